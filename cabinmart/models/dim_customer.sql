SELECT
    customer.customer_id,
    customer_name,
    customer.customer_group_id,
    customer_group_type,
    customer_group_name,
    if(
        listed.customer_group_id IS NOT NULL,
        customer_group_type,
        if(customer.customer_group_id IS NULL, 'Individual', 'Unknown group')
    ) AS customer_segment,
    email,
    phone_number,
    lifetime.*
FROM stg_customers AS customer
LEFT JOIN stg_customer_groups AS listed ON listed.customer_group_id = customer.customer_group_id,
LATERAL (
    SELECT
        count(*) AS lifetime_orders,
        coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS lifetime_gbv_eur,
        coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS lifetime_realized_revenue_eur
    FROM order_values
    WHERE order_values.customer_id = customer.customer_id
) AS lifetime
