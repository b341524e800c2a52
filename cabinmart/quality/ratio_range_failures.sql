SELECT *
FROM (
    SELECT 'fct_trips', 'booked_occupancy_rate', trip_id::VARCHAR, booked_occupancy_rate FROM fct_trips
    UNION ALL
    SELECT 'growth_metrics_daily', 'cancellation_rate', metric_date::VARCHAR, cancellation_rate
    FROM growth_metrics_daily
) AS ratios (model_name, column_name, record_key, found_value)
WHERE found_value NOT BETWEEN 0 AND 1
