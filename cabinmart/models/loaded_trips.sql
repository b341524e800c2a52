-- Staged trips beside their raw row.
SELECT * FROM trip_versions WHERE raw.update_id IS NULL
