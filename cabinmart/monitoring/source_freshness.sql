SELECT
    *,
    epoch_us(TIMESTAMP '2025-08-01' - last_ingested_at) / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'raw_orders', max(ingested_at) FROM raw_orders
    UNION ALL SELECT 'raw_trips', max(ingested_at) FROM raw_trips
    UNION ALL SELECT 'raw_customers', max(ingested_at) FROM raw_customers
    UNION ALL SELECT 'raw_customer_groups', max(ingested_at) FROM raw_customer_groups
    UNION ALL SELECT 'raw_aeroplanes', max(ingested_at) FROM raw_aeroplanes
    UNION ALL SELECT 'raw_aeroplane_models', max(ingested_at) FROM raw_aeroplane_models
) AS newest (table_name, last_ingested_at)
