-- Staged aircraft models beside their raw row.
SELECT
    trim(raw.manufacturer, ' ') AS manufacturer,
    trim(raw.aircraft_model, ' ') AS aircraft_model,
    trim(raw.manufacturer, ' ') || '||' || trim(raw.aircraft_model, ' ') AS aircraft_model_key,
    try_cast(regexp_extract(raw.max_seats, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS max_seats,
    try_cast(regexp_extract(raw.max_weight, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS max_weight_kg,
    try_cast(regexp_extract(raw.max_distance, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS max_distance_km,
    trim(raw.engine_type, ' ') AS engine_type,
    raw
FROM raw_aeroplane_models AS raw
