SELECT
    one.aircraft_id,
    one.trip_id,
    other.trip_id AS other_trip_id,
    max(epoch_us(least(one.end_at_utc, other.end_at_utc)) - epoch_us(greatest(one.start_at_utc, other.start_at_utc)))
        / 6e7 AS overlap_minutes
FROM timed_trips AS one
JOIN timed_trips AS other ON other.aircraft_id = one.aircraft_id AND other.trip_id > one.trip_id
WHERE one.duration_minutes > 0 AND other.duration_minutes > 0
GROUP BY ALL
HAVING overlap_minutes > 0
