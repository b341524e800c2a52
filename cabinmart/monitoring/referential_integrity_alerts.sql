SELECT
    ingested_at::DATE AS ingestion_date,
    count(*) AS orders,
    count(*) FILTER (unknown_trip) AS unknown_trip_orders,
    count(*) FILTER (unknown_customer) AS unknown_customer_orders,
    count(*) FILTER (unknown_trip OR unknown_customer) AS affected_orders,
    affected_orders / orders AS affected_share
FROM (
    SELECT
        ingested_at,
        trip_id IS NOT NULL AND NOT EXISTS (FROM raw_trips WHERE trip_id = raw_orders.trip_id) AS unknown_trip,
        customer_id IS NOT NULL AND NOT EXISTS (FROM raw_customers WHERE customer_id = raw_orders.customer_id)
            AS unknown_customer
    FROM raw_orders
)
GROUP BY ingestion_date
HAVING affected_orders > 0
