WITH RECURSIVE legs AS (
    SELECT origin_city, destination_city
    FROM dim_route
    WHERE origin_city <> destination_city
        AND origin_city IN (SELECT city_name FROM cities)
        AND destination_city IN (SELECT city_name FROM cities)
),
reached (origin_city, destination_city, min_legs) USING KEY (origin_city, destination_city) AS (
    SELECT *, 1 FROM legs
    UNION ALL
    SELECT DISTINCT reached.origin_city, legs.destination_city, min_legs + 1
    FROM reached
    JOIN legs ON legs.origin_city = reached.destination_city
    ANTI JOIN recurring.reached AS known
        ON known.origin_city = reached.origin_city AND known.destination_city = legs.destination_city
    WHERE reached.origin_city <> legs.destination_city
)
SELECT * FROM reached
