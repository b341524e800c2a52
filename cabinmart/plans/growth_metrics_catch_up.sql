WITH runs AS (
    (
        WITH raw_orders AS (SELECT * FROM raw_orders WHERE ingested_at::DATE <= '2025-07-27'),
        raw_trips AS (SELECT * FROM raw_trips WHERE ingested_at::DATE <= '2025-07-27')
        SELECT *, DATE '2025-07-27' AS last_run_date FROM ({growth_metrics_daily})
    )
    UNION ALL
    (
        WITH raw_orders AS (SELECT * FROM raw_orders WHERE ingested_at::DATE <= '2025-07-28'),
        raw_trips AS (SELECT * FROM raw_trips WHERE ingested_at::DATE <= '2025-07-28')
        SELECT *, DATE '2025-07-28' AS last_run_date FROM ({growth_metrics_daily})
    )
    UNION ALL
    (
        WITH raw_orders AS (SELECT * FROM raw_orders WHERE ingested_at::DATE <= '2025-07-29'),
        raw_trips AS (SELECT * FROM raw_trips WHERE ingested_at::DATE <= '2025-07-29')
        SELECT *, DATE '2025-07-29' AS last_run_date FROM ({growth_metrics_daily})
    )
    UNION ALL
    (
        WITH raw_orders AS (SELECT * FROM raw_orders WHERE ingested_at::DATE <= '2025-07-30'),
        raw_trips AS (SELECT * FROM raw_trips WHERE ingested_at::DATE <= '2025-07-30')
        SELECT *, DATE '2025-07-30' AS last_run_date FROM ({growth_metrics_daily})
    )
    UNION ALL
    (
        WITH raw_orders AS (SELECT * FROM raw_orders WHERE ingested_at::DATE <= '2025-07-31'),
        raw_trips AS (SELECT * FROM raw_trips WHERE ingested_at::DATE <= '2025-07-31')
        SELECT *, DATE '2025-07-31' AS last_run_date FROM ({growth_metrics_daily})
    )
)
SELECT *
FROM runs
WHERE last_run_date = '2025-07-27' OR metric_date >= last_run_date - 7
QUALIFY last_run_date = max(last_run_date) OVER (PARTITION BY metric_date)
