WITH memberships AS (
    SELECT DISTINCT customer_group_id, customer_id, lifetime_orders, lifetime_gbv_eur, lifetime_realized_revenue_eur
    FROM dim_customer
    WHERE customer_id IS NOT NULL
),
segments AS (
    SELECT customer_group_id, min(customer_group_type) AS customer_segment FROM stg_customer_groups GROUP BY ALL
    UNION
    SELECT customer_group_id, 'Unknown group' FROM stg_customers ANTI JOIN stg_customer_groups USING (customer_group_id)
)
SELECT
    customer_group_id,
    customer_segment,
    count(customer_id) AS members,
    count(*) FILTER (memberships.lifetime_orders > 0) AS ordering_members,
    coalesce(sum(lifetime_orders), 0)::BIGINT AS lifetime_orders,
    coalesce(sum(lifetime_gbv_eur), 0)::DECIMAL(28, 2) AS lifetime_gbv_eur,
    coalesce(sum(lifetime_realized_revenue_eur), 0)::DECIMAL(28, 2) AS lifetime_realized_revenue_eur,
    ordering_members / nullif(members, 0) AS adoption_rate
FROM segments
LEFT JOIN memberships USING (customer_group_id)
WHERE customer_group_id IS NOT NULL
GROUP BY customer_group_id, customer_segment
