-- The order fact together with its trip's cities and its service month.
SELECT
    *,
    trip_start_date AS order_service_date,
    date_trunc('month', trip_start_date)::DATE AS service_month
FROM order_values
LEFT JOIN stg_trips USING (trip_id)
