SELECT
    aircraft_size_segment,
    count(*) AS orders,
    if(max(distance_km) - min(distance_km) >= 1, regr_intercept(price_eur, distance_km), NULL) AS base_fare_eur,
    if(base_fare_eur IS NOT NULL, regr_slope(price_eur, distance_km), NULL) AS eur_per_km,
    if(base_fare_eur IS NOT NULL AND count(DISTINCT price_eur) > 1, corr(price_eur, distance_km) ** 2, NULL)
        AS r_squared
FROM orders_with_trips
JOIN route_distances USING (origin_city, destination_city)
JOIN (SELECT aircraft_id, max(max_seats) AS max_seats FROM dim_aircraft GROUP BY ALL) USING (aircraft_id)
JOIN capacity_segments USING (max_seats)
WHERE gross_booking_value_eur > 0
GROUP BY aircraft_size_segment
