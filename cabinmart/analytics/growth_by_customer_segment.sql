WITH segmented AS (
    SELECT
        *,
        (SELECT min(customer_segment)
            FROM dim_customer WHERE customer_id = orders_with_trips.customer_id) AS customer_segment,
        min(service_month) OVER (PARTITION BY customer_id) AS first_month
    FROM orders_with_trips
    WHERE service_month IS NOT NULL
),
months AS (
    SELECT
        service_month,
        customer_segment,
        count(*) AS orders,
        count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT customer_id) FILTER (service_month = first_month) AS new_customers,
        coalesce(sum(gross_booking_value_eur), 0)::DECIMAL(28, 2) AS gross_booking_value_eur,
        coalesce(sum(realized_revenue_eur), 0)::DECIMAL(28, 2) AS realized_revenue_eur
    FROM segmented
    GROUP BY service_month, customer_segment
)
SELECT
    months.*,
    (months.gross_booking_value_eur - prior.gross_booking_value_eur) / prior.gross_booking_value_eur AS gbv_growth
FROM months
LEFT JOIN months AS prior
    ON prior.service_month + INTERVAL 1 MONTH = months.service_month
    AND prior.customer_segment IS NOT DISTINCT FROM months.customer_segment
    AND prior.gross_booking_value_eur > 0
