SELECT
    named.city_name,
    region_name,
    cities.city_name IS NOT NULL AS is_listed,
    coalesce(time_zone IN (SELECT name FROM pg_timezone_names()), false) AS has_time_zone,
    latitude + longitude IS NOT NULL AS has_coordinates,
    (SELECT count(*) FROM stg_trips WHERE origin_city = named.city_name) AS departures,
    (SELECT count(*) FROM stg_trips WHERE destination_city = named.city_name) AS arrivals,
    (
        SELECT max(trip_start_date) FROM stg_trips WHERE named.city_name IN (origin_city, destination_city)
    ) AS latest_trip_date
FROM (
    SELECT city_name FROM cities UNION SELECT origin_city FROM stg_trips UNION SELECT destination_city FROM stg_trips
) AS named
LEFT JOIN cities ON cities.city_name = named.city_name
WHERE named.city_name IS NOT NULL
