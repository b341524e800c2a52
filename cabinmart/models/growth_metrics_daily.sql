-- Order rows and trip rows are stacked. Undated orders and undated trips form separate groups.
SELECT
    metric_date,
    count(DISTINCT customer_id) AS dau,
    count(*) FILTER (kind = 'order') AS orders,
    count(*) FILTER (order_status = 'FINISHED') AS finished_orders,
    count(*) FILTER (order_status = 'BOOKED') AS booked_orders,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gross_booking_value_eur,
    coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS realized_revenue_eur,
    count(*) FILTER (kind = 'trip') AS completed_or_scheduled_trips,
    count(DISTINCT route_name) FILTER (kind = 'trip') AS active_routes,
    count(DISTINCT aircraft_id) FILTER (kind = 'trip') AS active_aircraft,
    avg(booked_occupancy_rate) AS avg_booked_occupancy_rate,
    cancelled_orders / greatest(orders, 1) AS cancellation_rate
FROM (
    SELECT 'order' AS kind, order_service_date AS metric_date, * FROM fct_orders
    UNION ALL BY NAME
    SELECT 'trip' AS kind, trip_start_date AS metric_date, route_name, aircraft_id, booked_occupancy_rate FROM fct_trips
)
GROUP BY metric_date, if(metric_date IS NULL, kind, NULL)
