SELECT
    order_id,
    trip_id,
    ingested_at AS order_ingested_at,
    trip_ingested_at,
    if(trip_ingested_at IS NULL, 'no_trip', 'late_trip') AS outcome
FROM raw_orders
LEFT JOIN (SELECT trip_id, min(ingested_at) AS trip_ingested_at FROM raw_trips GROUP BY ALL) USING (trip_id)
WHERE trip_id IS NOT NULL AND (trip_ingested_at IS NULL OR trip_ingested_at > ingested_at + INTERVAL 24 HOURS)
