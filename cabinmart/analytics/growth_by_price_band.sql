SELECT
    service_month,
    CASE
        WHEN price_eur >= 2500 THEN 5
        WHEN price_eur >= 1000 THEN 4
        WHEN price_eur >= 500 THEN 3
        WHEN price_eur >= 250 THEN 2
        WHEN price_eur IS NOT NULL THEN 1
    END AS price_band,
    count(*) AS orders,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gross_booking_value_eur,
    coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS realized_revenue_eur,
    avg(is_cancelled) AS cancellation_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY service_month) AS order_share
FROM orders_with_trips
WHERE service_month IS NOT NULL
GROUP BY service_month, price_band
