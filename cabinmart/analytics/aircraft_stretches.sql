-- The time between consecutive take-offs and landings of an aircraft, and whether a flight fills it.
WITH moments AS (
    SELECT aircraft_id, unnest([start_at_utc, end_at_utc]) AS moment, unnest([1, -1]) AS change
    FROM timed_trips
    WHERE aircraft_id IS NOT NULL AND duration_minutes > 0
)
SELECT aircraft_id, moment AS since, lead(moment) OVER timeline AS until, sum(sum(change)) OVER timeline > 0 AS busy
FROM moments
GROUP BY aircraft_id, moment
WINDOW timeline AS (PARTITION BY aircraft_id ORDER BY moment)
