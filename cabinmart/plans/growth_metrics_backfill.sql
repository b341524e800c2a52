WITH stored AS (
    WITH raw_orders AS (SELECT * FROM raw_orders WHERE ingested_at < '2025-07-01'),
    raw_trips AS (SELECT * FROM raw_trips WHERE ingested_at < '2025-07-01')
    SELECT * FROM ({growth_metrics_daily})
),
recomputed AS (
    SELECT * FROM growth_metrics_daily WHERE metric_date BETWEEN '2025-06-10' AND '2025-06-25'
)
SELECT * FROM recomputed
UNION ALL
SELECT * FROM stored ANTI JOIN recomputed USING (metric_date)
