SELECT
    route_name,
    count(*) AS trips,
    sum(max_seats)::BIGINT AS seats_offered,
    sum(finished_orders + booked_orders)::BIGINT AS seats_sold,
    seats_sold / seats_offered AS load_factor,
    median(booked_occupancy_rate) AS median_occupancy,
    count(*) FILTER (booked_occupancy_rate >= 1) AS full_trips,
    count(*) FILTER (booked_occupancy_rate = 0) AS empty_trips,
    sum(gross_booking_value_eur) / seats_offered AS gbv_per_seat_offered
FROM fct_trips
WHERE route_name IS NOT NULL AND max_seats > 0
GROUP BY route_name
