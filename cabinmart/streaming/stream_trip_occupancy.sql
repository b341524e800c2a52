WITH current_orders AS (
    SELECT trip_id, order_status FROM stg_orders ANTI JOIN order_updates USING (order_id)
    UNION ALL
    SELECT trip_id, order_status FROM stream_order_upsert
)
SELECT
    trip_id,
    count(*) AS seats_sold,
    max_seats,
    if(max_seats > 0, seats_sold / max_seats, NULL) AS booked_occupancy_rate,
    coalesce(booked_occupancy_rate > 1, false) AS overbooked
FROM current_orders
LEFT JOIN (SELECT trip_id, max(max_seats) AS max_seats FROM fct_trips GROUP BY ALL) USING (trip_id)
WHERE trip_id IS NOT NULL AND order_status IN ('FINISHED', 'BOOKED')
GROUP BY trip_id, max_seats
