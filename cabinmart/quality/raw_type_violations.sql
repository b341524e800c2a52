WITH nulled (table_name, column_name, raw_value, ingested_at) AS (
    SELECT 'raw_orders', 'price_eur', raw.price_eur, raw.ingested_at FROM loaded_orders WHERE price_eur IS NULL
    UNION ALL
    SELECT 'raw_trips', 'start_timestamp', raw.start_timestamp, raw.ingested_at
    FROM loaded_trips WHERE start_at_local IS NULL
    UNION ALL
    SELECT 'raw_trips', 'end_timestamp', raw.end_timestamp, raw.ingested_at
    FROM loaded_trips WHERE end_at_local IS NULL
    UNION ALL
    SELECT 'raw_aeroplane_models', 'max_seats', raw.max_seats, raw.ingested_at
    FROM loaded_aeroplane_models WHERE max_seats IS NULL
    UNION ALL
    SELECT 'raw_aeroplane_models', 'max_weight', raw.max_weight, raw.ingested_at
    FROM loaded_aeroplane_models WHERE max_weight_kg IS NULL
    UNION ALL
    SELECT 'raw_aeroplane_models', 'max_distance', raw.max_distance, raw.ingested_at
    FROM loaded_aeroplane_models WHERE max_distance_km IS NULL
)
SELECT
    table_name,
    column_name,
    raw_value,
    count(*) AS row_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM nulled
WHERE raw_value IS NOT NULL
GROUP BY ALL
