SELECT
    date_trunc('month', trip_start_date)::DATE AS service_month,
    CASE
        WHEN booked_occupancy_rate IS NULL THEN NULL
        WHEN sold > max_seats THEN 'overbooked'
        WHEN sold = max_seats THEN 'full'
        WHEN 2 * sold >= max_seats THEN 'half or more'
        WHEN sold > 0 THEN 'under half'
        ELSE 'empty'
    END AS occupancy_band,
    count(*) AS trips,
    count(DISTINCT aircraft_id) AS active_aircraft,
    sum(sold)::BIGINT AS seats_sold,
    sum(cancelled_orders)::BIGINT AS cancelled_orders,
    sum(gross_booking_value_eur)::DECIMAL(28, 2) AS gross_booking_value_eur,
    sum(realized_revenue_eur)::DECIMAL(28, 2) AS realized_revenue_eur,
    avg(booked_occupancy_rate) AS avg_booked_occupancy_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY service_month) AS trip_share
FROM (SELECT *, finished_orders + booked_orders AS sold FROM fct_trips WHERE trip_start_date IS NOT NULL)
GROUP BY service_month, occupancy_band
