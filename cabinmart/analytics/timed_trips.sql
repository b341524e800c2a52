-- Staged trips with UTC times. DuckDB reads a repeated local hour with the later offset, so the offset of
-- the day before is tried first and kept if it leads back to the same local time.
WITH zones AS (
    SELECT city_name, time_zone FROM cities WHERE time_zone IN (SELECT name FROM pg_timezone_names())
),
tried AS (
    SELECT
        stg_trips.*,
        here.time_zone AS start_zone,
        there.time_zone AS end_zone,
        timezone(start_zone, start_at_local - INTERVAL 1 DAY) + INTERVAL 24 HOURS AS early_start,
        timezone(end_zone, end_at_local - INTERVAL 1 DAY) + INTERVAL 24 HOURS AS early_end
    FROM stg_trips
    LEFT JOIN zones AS here ON here.city_name = origin_city
    LEFT JOIN zones AS there ON there.city_name = destination_city
)
SELECT
    * EXCLUDE (start_zone, end_zone, early_start, early_end),
    timezone('UTC',
        if(timezone(start_zone, early_start) = start_at_local, early_start, timezone(start_zone, start_at_local)))
        AS start_at_utc,
    timezone('UTC', if(timezone(end_zone, early_end) = end_at_local, early_end, timezone(end_zone, end_at_local)))
        AS end_at_utc,
    (epoch_us(end_at_utc) - epoch_us(start_at_utc)) / 6e7 AS duration_minutes
FROM tried
