SELECT
    date_trunc('month', trip_start_date)::DATE AS service_month,
    manufacturer,
    aircraft_model,
    aircraft_size_segment,
    count(*) AS trips,
    count(DISTINCT aircraft_id) AS active_aircraft,
    sum(finished_orders + booked_orders)::BIGINT AS seats_sold,
    sum(cancelled_orders)::BIGINT AS cancelled_orders,
    sum(gross_booking_value_eur)::DECIMAL(28, 2) AS gross_booking_value_eur,
    sum(realized_revenue_eur)::DECIMAL(28, 2) AS realized_revenue_eur,
    avg(booked_occupancy_rate) AS avg_booked_occupancy_rate
FROM fct_trips
LEFT JOIN capacity_segments USING (max_seats)
WHERE trip_start_date IS NOT NULL
GROUP BY ALL
