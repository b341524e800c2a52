WITH numbers AS (
    SELECT
        side,
        metric_date,
        unnest([
            'dau', 'orders', 'cancelled_orders', 'completed_or_scheduled_trips',
            'gross_booking_value_eur', 'realized_revenue_eur'
        ]) AS metric_name,
        unnest([
            dau, orders, cancelled_orders, completed_or_scheduled_trips,
            gross_booking_value_eur, realized_revenue_eur
        ])::DECIMAL(28, 2) AS number
    FROM (
        SELECT 'stored' AS side, * FROM growth_metrics_incremental
        UNION ALL
        SELECT 'rebuilt', * FROM growth_metrics_daily
    )
    WHERE metric_date IS NOT NULL
)
SELECT
    metric_date,
    metric_name,
    max(number) FILTER (side = 'stored') AS stored_value,
    max(number) FILTER (side = 'rebuilt') AS rebuilt_value,
    (coalesce(rebuilt_value, 0) - coalesce(stored_value, 0))::DECIMAL(28, 2) AS difference
FROM numbers
GROUP BY metric_date, metric_name
HAVING stored_value IS DISTINCT FROM rebuilt_value
