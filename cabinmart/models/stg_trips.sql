SELECT * EXCLUDE (raw) FROM loaded_trips
