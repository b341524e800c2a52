WITH months AS (
    SELECT
        service_month,
        region_name,
        count(*) AS orders,
        count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT route_name) AS routes_with_orders,
        coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gross_booking_value_eur,
        coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS realized_revenue_eur,
        avg(is_cancelled) AS cancellation_rate
    FROM orders_with_trips
    LEFT JOIN cities ON city_name = origin_city
    WHERE service_month IS NOT NULL
    GROUP BY service_month, region_name
)
SELECT months.*, (months.orders - prior.orders) / prior.orders AS orders_growth
FROM months
LEFT JOIN months AS prior
    ON prior.service_month + INTERVAL 1 MONTH = months.service_month
    AND prior.region_name IS NOT DISTINCT FROM months.region_name
