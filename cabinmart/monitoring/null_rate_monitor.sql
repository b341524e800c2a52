WITH cells AS (
    SELECT 'raw_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
    UNION ALL
    SELECT 'raw_trips' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trips)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
    UNION ALL
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
    UNION ALL
    SELECT 'raw_customer_groups' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customer_groups)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
    UNION ALL
    SELECT 'raw_aeroplanes' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_aeroplanes)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
    UNION ALL
    SELECT 'raw_aeroplane_models' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_aeroplane_models)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
)
SELECT
    table_name,
    column_name,
    ingested_at::TIMESTAMP::DATE AS ingestion_date,
    count(*) AS row_count,
    count(*) FILTER (content IS NULL) AS null_count,
    count(*) FILTER (trim(content, ' ') = '') AS blank_count,
    (null_count + blank_count) / row_count AS missing_rate
FROM cells
GROUP BY table_name, column_name, ingestion_date
