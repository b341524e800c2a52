SELECT
    grain,
    date_trunc(grain, order_service_date)::DATE AS period_start,
    count(DISTINCT customer_id) AS active_customers,
    count(*) AS orders
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM fct_orders)
WHERE order_service_date IS NOT NULL
GROUP BY ALL
