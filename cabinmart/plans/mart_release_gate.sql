WITH guards (mart, upstream) AS (
    VALUES
        ('dim_customer', ['stg_customers', 'stg_customer_groups', 'stg_orders']),
        ('dim_aircraft', ['stg_aeroplanes', 'stg_aeroplane_models']),
        ('dim_route', ['stg_trips']),
        ('fct_orders', ['stg_orders', 'stg_trips']),
        ('fct_trips', ['stg_orders', 'stg_trips', 'stg_aeroplanes', 'stg_aeroplane_models']),
        ('growth_metrics_daily',
            ['fct_orders', 'fct_trips', 'stg_orders', 'stg_trips', 'stg_aeroplanes', 'stg_aeroplane_models'])
),
tests AS (
    SELECT * FROM staging_test_report UNION ALL SELECT * FROM mart_test_report
)
SELECT
    mart AS model_name,
    row_count AS candidate_rows,
    count(*) AS test_count,
    count(*) FILTER (status = 'error') AS error_tests,
    count(*) FILTER (status = 'warn') AS warn_tests,
    error_tests = 0 AS released
FROM guards
JOIN tests ON tests.model_name = mart OR list_contains(upstream, tests.model_name)
JOIN build_warehouse ON build_warehouse.model_name = mart
GROUP BY mart, row_count
