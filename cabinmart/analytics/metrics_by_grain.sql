SELECT
    grain,
    grain_key,
    count(*) AS orders,
    count(DISTINCT customer_id) AS active_customers,
    sum(is_cancelled)::BIGINT AS cancelled_orders,
    coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gross_booking_value_eur,
    coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS realized_revenue_eur,
    avg(is_cancelled) AS cancellation_rate
FROM (
    SELECT
        *,
        unnest(['date', 'route', 'trip']) AS grain,
        unnest([order_service_date::VARCHAR, route_name, trip_id::VARCHAR]) AS grain_key
    FROM fct_orders
)
GROUP BY grain, grain_key
