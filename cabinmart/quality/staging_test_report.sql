WITH declared (model_name, column_name, tests) AS (
    VALUES
        ('stg_customers', 'customer_id', ['not_null', 'unique']),
        ('stg_customer_groups', 'customer_group_id', ['not_null', 'unique']),
        ('stg_customer_groups', 'customer_group_type', ['accepted_values']),
        ('stg_aeroplanes', 'aircraft_id', ['not_null', 'unique']),
        ('stg_aeroplanes', 'aircraft_model_key', ['relationships']),
        ('stg_aeroplane_models', 'aircraft_model_key', ['not_null', 'unique']),
        ('stg_aeroplane_models', 'max_seats', ['not_null', 'non_negative']),
        ('stg_aeroplane_models', 'max_distance_km', ['not_null', 'non_negative']),
        ('stg_trips', 'trip_id', ['not_null', 'unique']),
        ('stg_trips', 'aircraft_id', ['not_null', 'relationships']),
        ('stg_trips', 'end_at_local', ['valid_time_order']),
        ('stg_orders', 'order_id', ['not_null', 'unique']),
        ('stg_orders', 'customer_id', ['not_null', 'relationships']),
        ('stg_orders', 'trip_id', ['not_null', 'relationships']),
        ('stg_orders', 'price_eur', ['not_null', 'non_negative']),
        ('stg_orders', 'order_status', ['accepted_values'])
),
found (model_name, column_name, test_name) AS (
    SELECT model_name, column_name, 'not_null' FROM not_null_failures
    UNION ALL SELECT model_name, column_name, 'non_negative' FROM negative_value_failures
    UNION ALL SELECT model_name, column_name, 'relationships' FROM relationship_failures
    UNION ALL SELECT model_name, column_name, 'accepted_values' FROM accepted_value_failures
    UNION ALL SELECT 'stg_trips', 'end_at_local', 'valid_time_order' FROM trips_ending_before_start
    UNION ALL
    SELECT model_name, column_name, 'unique'
    FROM unique_key_failures JOIN declared USING (model_name)
    WHERE list_contains(tests, 'unique')
)
SELECT
    model_name,
    column_name,
    test_name,
    if(test_name = 'valid_time_order', 'warn', 'error') AS severity,
    count(found.test_name) AS failures,
    if(failures = 0, 'pass', severity) AS status
FROM (SELECT model_name, column_name, unnest(tests) AS test_name FROM declared)
LEFT JOIN found USING (model_name, column_name, test_name)
GROUP BY model_name, column_name, test_name
