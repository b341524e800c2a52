WITH months AS (
    SELECT
        service_month,
        route_name,
        count(*) AS orders,
        coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gbv,
        coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS revenue
    FROM orders_with_trips
    WHERE service_month IS NOT NULL AND route_name IS NOT NULL
    GROUP BY ALL
),
prior AS (
    SELECT (service_month + INTERVAL 1 MONTH)::DATE AS service_month, route_name, gbv AS prior_gbv
    FROM months WHERE gbv > 0
)
SELECT
    service_month,
    route_name,
    (row_number() OVER (PARTITION BY service_month ORDER BY gbv DESC, route_name))::INTEGER AS route_rank,
    orders,
    gbv AS gross_booking_value_eur,
    revenue AS realized_revenue_eur,
    if(sum(gbv) OVER whole_month > 0, gbv / sum(gbv) OVER whole_month, NULL) AS gbv_share,
    (gbv - prior_gbv) / prior_gbv AS gbv_growth
FROM months
LEFT JOIN prior USING (service_month, route_name)
WINDOW whole_month AS (PARTITION BY service_month)
QUALIFY route_rank <= 10
