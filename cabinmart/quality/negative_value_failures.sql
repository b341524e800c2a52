SELECT model_name, column_name, record_key, found_value::DECIMAL(18, 2) AS found_value
FROM (
    SELECT 'stg_orders', 'price_eur', order_id::VARCHAR, price_eur FROM stg_orders
    UNION ALL SELECT 'stg_aeroplane_models', 'max_seats', aircraft_model_key, max_seats FROM stg_aeroplane_models
    UNION ALL SELECT 'stg_aeroplane_models', 'max_distance_km', aircraft_model_key, max_distance_km
    FROM stg_aeroplane_models
) AS amounts (model_name, column_name, record_key, found_value)
WHERE found_value < 0
