WITH series (metric_date, metric_name, metric_value) AS (
    SELECT metric_date, 'realized_revenue_eur', realized_revenue_eur::DOUBLE FROM growth_metrics_daily
    UNION ALL SELECT metric_date, 'cancellation_rate', cancellation_rate FROM growth_metrics_daily
),
with_history AS (
    SELECT
        *,
        list(metric_value) OVER (PARTITION BY metric_name ORDER BY metric_date
            ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
            AS history
    FROM series
    WHERE metric_date IS NOT NULL
)
SELECT
    metric_date,
    metric_name,
    metric_value,
    if(list_unique(history) = 1, history[1], list_avg(history)) AS history_mean,
    if(list_unique(history) = 1, 0, list_stddev_samp(history)) AS history_stddev,
    if(metric_value > history_mean, 'high', 'low') AS direction
FROM with_history
WHERE len(history) = 28 AND abs(metric_value - history_mean) > 3 * history_stddev
