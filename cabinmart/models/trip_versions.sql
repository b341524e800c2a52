-- Every raw trip and trip update, staged, beside its raw values. Raw trips have no update_id.
SELECT
    raw.trip_id,
    trim(raw.origin_city, ' ') AS origin_city,
    trim(raw.destination_city, ' ') AS destination_city,
    trim(raw.origin_city, ' ') || ' -> ' || trim(raw.destination_city, ' ') AS route_name,
    raw.airplane_id AS aircraft_id,
    try_cast(
        regexp_extract(raw.start_timestamp, '^\s*(\d{4}-\d\d-\d\d[ T]\d\d:\d\d[\d:.]*)\s*$', 1) AS TIMESTAMP
    ) AS start_at_local,
    try_cast(
        regexp_extract(raw.end_timestamp, '^\s*(\d{4}-\d\d-\d\d[ T]\d\d:\d\d[\d:.]*)\s*$', 1) AS TIMESTAMP
    ) AS end_at_local,
    start_at_local::DATE AS trip_start_date,
    raw
FROM (SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM trip_updates) AS raw
