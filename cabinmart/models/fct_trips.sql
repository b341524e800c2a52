SELECT
    trip_id, trip_start_date, origin_city, destination_city, route_name, aircraft_id,
    manufacturer, aircraft_model, max_seats,
    sales.*,
    if(max_seats > 0, (finished_orders + booked_orders) / max_seats, NULL) AS booked_occupancy_rate
FROM stg_trips
LEFT JOIN dim_aircraft USING (aircraft_id),
LATERAL (
    SELECT
        count(*) AS total_orders,
        count(DISTINCT customer_id) AS unique_customers,
        count(*) FILTER (order_status = 'FINISHED') AS finished_orders,
        count(*) FILTER (order_status = 'BOOKED') AS booked_orders,
        count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
        coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gross_booking_value_eur,
        coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS realized_revenue_eur
    FROM order_values
    WHERE order_values.trip_id = stg_trips.trip_id
) AS sales
