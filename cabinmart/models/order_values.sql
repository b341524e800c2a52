-- Staged orders with what each adds to booking value and to revenue.
SELECT
    *,
    if(order_status IN ('FINISHED', 'BOOKED'), price_eur, 0)::DECIMAL(18, 2) AS gross_booking_value_eur,
    if(order_status = 'FINISHED', price_eur, 0)::DECIMAL(18, 2) AS realized_revenue_eur,
    (order_status IS NOT DISTINCT FROM 'CANCELLED')::INTEGER AS is_cancelled
FROM stg_orders
