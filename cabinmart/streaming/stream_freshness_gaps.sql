SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours, if(gap_hours > 48, 'error', 'warn') AS status
FROM (SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS gap_start, ingested_at AS gap_end FROM raw_orders)
WHERE gap_hours > 24
