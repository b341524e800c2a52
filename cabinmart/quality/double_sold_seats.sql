SELECT
    trip_id,
    seat_no,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    min(order_id) AS first_order_id,
    max(order_id) AS last_order_id
FROM stg_orders
WHERE order_status IN ('FINISHED', 'BOOKED') AND order_id IS NOT NULL AND trip_id IS NOT NULL AND seat_no <> ''
GROUP BY trip_id, seat_no
HAVING order_count > 1
