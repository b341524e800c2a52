SELECT
    order_service_date AS metric_date,
    count(DISTINCT customer_id) AS dau,
    count(*) AS orders,
    count(*) FILTER (order_status = 'FINISHED') AS finished_orders,
    count(*) FILTER (order_status = 'BOOKED') AS booked_orders,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gross_booking_value_eur,
    coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS realized_revenue_eur,
    cancelled_orders / orders AS cancellation_rate
FROM fct_orders
GROUP BY order_service_date
