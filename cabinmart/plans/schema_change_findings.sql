WITH declared AS (
    SELECT *
    FROM (SELECT file_id, source_name, unnest(declared_columns, recursive := true) FROM extract_files)
    SEMI JOIN expected_columns USING (source_name)
    WHERE column_name IS NOT NULL
),
found (file_id, column_name, finding, action) AS (
    SELECT file_id, column_name, 'missing_column', 'fail'
    FROM extract_files JOIN expected_columns USING (source_name) ANTI JOIN declared USING (file_id, column_name)
    UNION ALL
    SELECT file_id, column_name, 'type_change', 'fail'
    FROM declared JOIN expected_columns USING (source_name, column_name)
    WHERE data_type IS DISTINCT FROM expected_type
    UNION ALL
    SELECT file_id, column_name, if(is_nullable, 'new_nullable_column', 'new_required_column'),
        if(is_nullable, 'allow', 'hold')
    FROM declared ANTI JOIN expected_columns USING (source_name, column_name)
    UNION ALL
    SELECT file_id, NULL, 'unknown_source', 'fail' FROM extract_files ANTI JOIN expected_columns USING (source_name)
)
SELECT DISTINCT file_id, source_name, ingestion_date, run_id, column_name, finding, action
FROM found
JOIN extract_files USING (file_id)
