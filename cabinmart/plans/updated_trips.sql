SELECT * FROM raw_trips ANTI JOIN trip_updates USING (trip_id)
UNION ALL
(SELECT DISTINCT ON (trip_id) * EXCLUDE (update_id) FROM trip_updates ORDER BY update_id DESC)
