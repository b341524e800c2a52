-- Every raw order and order update, staged, beside its raw values. Raw orders have no update_id.
SELECT
    raw.order_id,
    raw.customer_id,
    raw.trip_id,
    try_cast(regexp_extract(raw.price_eur, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DECIMAL(18, 2)) AS price_eur,
    upper(trim(raw.seat_no, ' ')) AS seat_no,
    upper(trim(raw.status, ' ')) AS order_status,
    raw
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_updates) AS raw
