SELECT trip_id, aircraft_id, route_name, start_at_local, end_at_local, start_at_utc, end_at_utc, duration_minutes
FROM timed_trips
