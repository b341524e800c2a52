SELECT *
FROM (
    SELECT 'stg_customers', customer_id::VARCHAR, count(*), count(DISTINCT staged)
    FROM stg_customers AS staged GROUP BY customer_id
    UNION ALL
    SELECT 'stg_customer_groups', customer_group_id::VARCHAR, count(*), count(DISTINCT staged)
    FROM stg_customer_groups AS staged GROUP BY customer_group_id
    UNION ALL
    SELECT 'stg_aeroplanes', aircraft_id::VARCHAR, count(*), count(DISTINCT staged)
    FROM stg_aeroplanes AS staged GROUP BY aircraft_id
    UNION ALL
    SELECT 'stg_aeroplane_models', aircraft_model_key, count(*), count(DISTINCT staged)
    FROM stg_aeroplane_models AS staged GROUP BY aircraft_model_key
    UNION ALL
    SELECT 'stg_trips', trip_id::VARCHAR, count(*), count(DISTINCT staged) FROM stg_trips AS staged GROUP BY trip_id
    UNION ALL
    SELECT 'stg_orders', order_id::VARCHAR, count(*), count(DISTINCT staged) FROM stg_orders AS staged GROUP BY order_id
) AS counted (model_name, key_value, row_count, version_count)
WHERE key_value IS NOT NULL AND row_count > 1
