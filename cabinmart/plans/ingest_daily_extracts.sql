SELECT
    source_name,
    ingestion_date,
    run_id,
    CASE min(worst) WHEN 'fail' THEN 'failed' WHEN 'hold' THEN 'held' ELSE 'loaded' END AS status,
    count(*) AS file_count,
    count(worst) AS blocking_files,
    sum(len(records))::BIGINT AS record_count,
    if(status = 'loaded', record_count, 0) AS loaded_rows
FROM delivered_files
LEFT JOIN (SELECT file_id, min(action) AS worst FROM schema_change_findings WHERE action <> 'allow' GROUP BY ALL)
    USING (file_id)
GROUP BY source_name, ingestion_date, run_id
