WITH routes AS (
    SELECT
        origin_city,
        destination_city,
        count(*) AS trips,
        median(duration_minutes) FILTER (duration_minutes > 0) AS median_duration_minutes
    FROM timed_trips
    WHERE route_name IS NOT NULL
    GROUP BY ALL
),
prices AS (
    SELECT origin_city, destination_city, count(*) AS seats, avg(price_eur) AS avg_price_eur
    FROM orders_with_trips
    WHERE gross_booking_value_eur > 0
    GROUP BY ALL
)
SELECT
    origin_city,
    destination_city,
    distance_km,
    trips,
    median_duration_minutes,
    coalesce(seats, 0) AS priced_seats,
    avg_price_eur,
    avg_price_eur / nullif(distance_km, 0) AS price_per_km
FROM routes
LEFT JOIN route_distances USING (origin_city, destination_city)
LEFT JOIN prices USING (origin_city, destination_city)
