SELECT
    (raw.ingested_at::DATE - age::INTEGER)::TIMESTAMP AS window_start,
    window_start + INTERVAL 7 DAYS AS window_end,
    count(*) AS orders,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    coalesce(sum(price_eur) FILTER (order_status IN ('FINISHED', 'BOOKED')), 0)::DECIMAL(28, 2)
        AS gross_booking_value_eur,
    cancelled_orders / orders AS cancellation_rate
FROM (SELECT *, unnest(range(7)) AS age FROM loaded_orders)
GROUP BY window_start
