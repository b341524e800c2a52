SELECT model_name, column_name, found_value, count(*) AS row_count, min(ingested_at) AS first_ingested_at
FROM (
    SELECT 'stg_orders', 'order_status', order_status, raw.ingested_at
    FROM loaded_orders
    WHERE order_status NOT IN ('FINISHED', 'BOOKED', 'CANCELLED')
    UNION ALL
    SELECT 'stg_customer_groups', 'customer_group_type', trim(group_type, ' '), ingested_at
    FROM raw_customer_groups
    WHERE trim(group_type, ' ') NOT IN ('Company', 'Private Group', 'Organisation')
) AS unlisted (model_name, column_name, found_value, ingested_at)
GROUP BY ALL
