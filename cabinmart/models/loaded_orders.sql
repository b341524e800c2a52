-- Staged orders beside their raw row.
SELECT * FROM order_versions WHERE raw.update_id IS NULL
