SELECT *, cancelled_orders / orders AS cancellation_rate
FROM (SELECT route_name, count(*) AS orders, sum(is_cancelled)::BIGINT AS cancelled_orders FROM fct_orders GROUP BY ALL)
WHERE cancelled_orders * 5 > orders
