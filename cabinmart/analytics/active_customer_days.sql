SELECT DISTINCT customer_id, order_service_date AS day
FROM fct_orders
WHERE customer_id IS NOT NULL AND order_service_date IS NOT NULL
