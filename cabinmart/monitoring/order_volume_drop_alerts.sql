SELECT *, (previous_orders - orders) / previous_orders AS drop_rate
FROM (
    SELECT yesterday.metric_date + 1 AS metric_date, coalesce(today.orders, 0) AS orders, yesterday.orders
        AS previous_orders
    FROM daily_order_metrics AS yesterday
    LEFT JOIN daily_order_metrics AS today ON today.metric_date = yesterday.metric_date + 1
)
WHERE metric_date <= (SELECT max(order_service_date) FROM fct_orders) AND orders * 10 < previous_orders * 7
