SELECT
    stg_aeroplanes.*,
    max_seats,
    max_weight_kg,
    max_distance_km,
    engine_type,
    if(max_seats <= 20, 'Private jet', if(max_seats <= 100, 'Regional',
        if(max_seats <= 220, 'Narrow-body', 'Wide-body')))
        AS aircraft_size_segment
FROM stg_aeroplanes
LEFT JOIN stg_aeroplane_models USING (aircraft_model_key)
