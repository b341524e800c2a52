SELECT
    date_trunc('month', trip_start_date)::DATE AS service_month,
    count(*) AS orders,
    count(*) FILTER (lag > 7) AS missed_orders,
    coalesce(sum(price_eur) FILTER (lag > 7 AND order_status IN ('FINISHED', 'BOOKED')), 0)::DECIMAL(28, 2)
        AS missed_gbv_eur,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_days,
    max(lag) AS max_lag_days
FROM (
    SELECT *, (raw.ingested_at::DATE - trip_start_date)::INTEGER AS lag
    FROM loaded_orders JOIN stg_trips USING (trip_id)
)
WHERE trip_start_date IS NOT NULL
GROUP BY service_month
