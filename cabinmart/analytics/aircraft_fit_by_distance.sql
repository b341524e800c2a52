SELECT
    aircraft_size_segment,
    (floor(distance_km / 1000) * 1000)::INTEGER AS distance_band_km,
    count(*) AS trips,
    sum(finished_orders + booked_orders)::BIGINT AS seats_sold,
    sum(gross_booking_value_eur)::DECIMAL(28, 2) AS gross_booking_value_eur,
    avg(booked_occupancy_rate) AS avg_booked_occupancy_rate,
    count(*) FILTER (distance_km > range_km) AS beyond_range_trips
FROM fct_trips
LEFT JOIN capacity_segments USING (max_seats)
LEFT JOIN route_distances USING (origin_city, destination_city)
LEFT JOIN (SELECT aircraft_id, max(max_distance_km) AS range_km FROM dim_aircraft GROUP BY ALL) USING (aircraft_id)
GROUP BY ALL
