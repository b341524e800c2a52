-- Every row of the staged orders and of the models that read them, without its doubles.
SELECT *
FROM (
    SELECT 'stg_orders', to_json(exact)::VARCHAR, NULL, NULL
    FROM stg_orders AS exact
    UNION ALL
    SELECT 'int_trip_bookings', to_json(exact)::VARCHAR, gross_booking_value_eur, realized_revenue_eur
    FROM (SELECT * EXCLUDE (booked_occupancy_rate) FROM int_trip_bookings) AS exact
    UNION ALL
    SELECT 'int_customers_enriched', to_json(exact)::VARCHAR, lifetime_gbv_eur, lifetime_realized_revenue_eur
    FROM int_customers_enriched AS exact
    UNION ALL
    SELECT 'dim_customer', to_json(exact)::VARCHAR, lifetime_gbv_eur, lifetime_realized_revenue_eur
    FROM dim_customer AS exact
    UNION ALL
    SELECT 'fct_orders', to_json(exact)::VARCHAR, gross_booking_value_eur, realized_revenue_eur
    FROM fct_orders AS exact
    UNION ALL
    SELECT 'fct_trips', to_json(exact)::VARCHAR, gross_booking_value_eur, realized_revenue_eur
    FROM (SELECT * EXCLUDE (booked_occupancy_rate) FROM fct_trips) AS exact
    UNION ALL
    SELECT 'growth_metrics_daily', to_json(exact)::VARCHAR, gross_booking_value_eur, realized_revenue_eur
    FROM (SELECT * EXCLUDE (avg_booked_occupancy_rate, cancellation_rate) FROM growth_metrics_daily) AS exact
) AS built (model_name, content, gbv, revenue)
