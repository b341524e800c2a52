SELECT DISTINCT ON (order_id) * EXCLUDE (raw), raw.update_id AS update_id, raw.ingested_at AS ingested_at
FROM order_versions
WHERE raw.update_id IS NOT NULL
ORDER BY raw.update_id DESC
