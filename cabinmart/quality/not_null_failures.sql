SELECT *
FROM (
    SELECT 'stg_customers', 'customer_id', NULL::VARCHAR, ingested_at FROM raw_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'stg_customer_groups', 'customer_group_id', NULL, ingested_at FROM raw_customer_groups WHERE group_id IS NULL
    UNION ALL
    SELECT 'stg_aeroplanes', 'aircraft_id', NULL, ingested_at FROM raw_aeroplanes WHERE airplane_id IS NULL
    UNION ALL
    SELECT
        'stg_aeroplane_models',
        unnest(list_where(
            ['aircraft_model_key', 'max_seats', 'max_distance_km'],
            [aircraft_model_key IS NULL, max_seats IS NULL, max_distance_km IS NULL]
        )),
        aircraft_model_key,
        raw.ingested_at
    FROM loaded_aeroplane_models
    UNION ALL
    SELECT
        'stg_trips',
        unnest(list_where(['trip_id', 'aircraft_id'], [trip_id IS NULL, aircraft_id IS NULL])),
        trip_id::VARCHAR,
        raw.ingested_at
    FROM loaded_trips
    UNION ALL
    SELECT
        'stg_orders',
        unnest(list_where(
            ['order_id', 'customer_id', 'trip_id', 'price_eur'],
            [order_id IS NULL, customer_id IS NULL, trip_id IS NULL, price_eur IS NULL]
        )),
        order_id::VARCHAR,
        raw.ingested_at
    FROM loaded_orders
) AS missing (model_name, column_name, record_key, ingested_at)
