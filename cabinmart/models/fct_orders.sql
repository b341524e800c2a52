SELECT
    order_id, customer_id, trip_id, order_service_date, route_name, aircraft_id, price_eur, seat_no,
    order_status, gross_booking_value_eur, realized_revenue_eur, is_cancelled
FROM orders_with_trips
