SELECT
    origin_city,
    destination_city,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(there.latitude - here.latitude) / 2) ** 2
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
        * sin(radians(there.longitude - here.longitude) / 2) ** 2
    ))) AS distance_km
FROM dim_route
JOIN cities AS here ON here.city_name = origin_city
JOIN cities AS there ON there.city_name = destination_city
WHERE here.latitude + here.longitude + there.latitude + there.longitude IS NOT NULL
