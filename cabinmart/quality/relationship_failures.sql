SELECT *
FROM (
    SELECT 'stg_orders', 'customer_id', order_id, customer_id::VARCHAR
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_orders', 'trip_id', order_id, trip_id::VARCHAR
    FROM stg_orders ANTI JOIN stg_trips USING (trip_id)
    UNION ALL
    SELECT 'stg_trips', 'aircraft_id', trip_id, aircraft_id::VARCHAR
    FROM stg_trips ANTI JOIN stg_aeroplanes USING (aircraft_id)
    UNION ALL
    SELECT 'stg_aeroplanes', 'aircraft_model_key', aircraft_id, aircraft_model_key
    FROM stg_aeroplanes ANTI JOIN stg_aeroplane_models USING (aircraft_model_key)
) AS orphans (model_name, column_name, record_id, missing_value)
WHERE missing_value IS NOT NULL
