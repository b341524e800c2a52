WITH valued (model_names, row_count, gbv, revenue) AS (
    SELECT ['int_customers_enriched', 'dim_customer'], count(*), sum(lifetime_gbv_eur),
        sum(lifetime_realized_revenue_eur)
    FROM dim_customer
    UNION ALL
    SELECT ['int_trip_bookings', 'fct_trips'], count(*), sum(gross_booking_value_eur), sum(realized_revenue_eur)
    FROM fct_trips
    UNION ALL
    SELECT ['fct_orders'], count(*), sum(gross_booking_value_eur), sum(realized_revenue_eur)
    FROM fct_orders
    UNION ALL
    SELECT ['growth_metrics_daily'], count(*), sum(gross_booking_value_eur), sum(realized_revenue_eur)
    FROM growth_metrics_daily
),
described (model_name, row_count, gbv, revenue) AS (
    SELECT unnest(model_names), row_count, coalesce(gbv, 0), coalesce(revenue, 0) FROM valued
    UNION ALL SELECT 'stg_customers', count(*), NULL, NULL FROM stg_customers
    UNION ALL SELECT 'stg_customer_groups', count(*), NULL, NULL FROM stg_customer_groups
    UNION ALL SELECT 'stg_aeroplanes', count(*), NULL, NULL FROM stg_aeroplanes
    UNION ALL SELECT 'stg_aeroplane_models', count(*), NULL, NULL FROM stg_aeroplane_models
    UNION ALL SELECT 'stg_trips', count(*), NULL, NULL FROM stg_trips
    UNION ALL SELECT 'stg_orders', count(*), NULL, NULL FROM stg_orders
    UNION ALL SELECT 'dim_aircraft', count(*), NULL, NULL FROM dim_aircraft
    UNION ALL SELECT 'dim_route', count(*), NULL, NULL FROM dim_route
)
SELECT
    model_name,
    CASE model_name[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts' END AS layer,
    row_count,
    gbv::DECIMAL(28, 2) AS gross_booking_value_eur,
    revenue::DECIMAL(28, 2) AS realized_revenue_eur
FROM described
