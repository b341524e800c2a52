SELECT
    grouping(service_month, customer_segment, aircraft_size_segment, order_status)::INTEGER AS rolled_up,
    service_month,
    customer_segment,
    aircraft_size_segment,
    order_status,
    count(*) AS orders,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gross_booking_value_eur,
    coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS realized_revenue_eur
FROM orders_with_trips
LEFT JOIN (SELECT customer_id, min(customer_segment) AS customer_segment
    FROM dim_customer GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT aircraft_id, min(aircraft_size_segment) AS aircraft_size_segment FROM dim_aircraft GROUP BY ALL)
    USING (aircraft_id)
GROUP BY CUBE (service_month, customer_segment, aircraft_size_segment, order_status)
HAVING count(*) > 0
