SELECT * FROM stg_trips WHERE end_at_local < start_at_local
