WITH stored AS (
    WITH raw_orders AS (SELECT * FROM raw_orders WHERE ingested_at < '2025-07-28'),
    raw_trips AS (SELECT * FROM raw_trips WHERE ingested_at < '2025-07-28')
    SELECT * FROM ({fct_orders})
)
SELECT * FROM stored WHERE order_service_date IS NULL OR order_service_date < '2025-07-24'
UNION ALL
SELECT * FROM fct_orders WHERE order_service_date >= '2025-07-24'
