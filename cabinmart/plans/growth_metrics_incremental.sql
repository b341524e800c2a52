WITH stored AS (
    WITH raw_orders AS (SELECT * FROM raw_orders WHERE ingested_at < '2025-07-28'),
    raw_trips AS (SELECT * FROM raw_trips WHERE ingested_at < '2025-07-28')
    SELECT * FROM ({growth_metrics_daily})
),
recomputed AS (
    SELECT * FROM growth_metrics_daily WHERE metric_date >= '2025-07-24'
)
SELECT * FROM recomputed
UNION ALL
SELECT * FROM stored ANTI JOIN recomputed USING (metric_date)
