-- What the behavioural clusters are learned from.
SELECT
    customer_id,
    count(*) AS orders,
    coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gbv_eur,
    avg(is_cancelled) AS cancellation_rate,
    (max(max(order_service_date)) OVER () - max(order_service_date))::INTEGER AS recency_days
FROM fct_orders
WHERE customer_id IS NOT NULL AND order_service_date IS NOT NULL
GROUP BY customer_id
