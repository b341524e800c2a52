SELECT
    md5(route_name) AS route_id,
    origin_city,
    destination_city,
    route_name,
    count(*) AS trip_count,
    min(trip_start_date) AS first_trip_date,
    max(trip_start_date) AS latest_trip_date
FROM stg_trips
GROUP BY ALL
