WITH ranked AS (
    SELECT *, 1 + 10 * (row_number() OVER (ORDER BY lifetime_gbv_eur DESC, customer_id) - 1) // count(*) OVER ()
        AS decile
    FROM (SELECT DISTINCT customer_id, lifetime_orders, lifetime_gbv_eur
        FROM dim_customer WHERE customer_id IS NOT NULL)
),
deciles AS (
    SELECT
        decile::INTEGER AS decile,
        count(*) AS customers,
        sum(lifetime_orders)::BIGINT AS orders,
        sum(lifetime_gbv_eur)::DECIMAL(28, 2) AS gbv_eur,
        min(lifetime_gbv_eur) AS min_gbv_eur,
        max(lifetime_gbv_eur) AS max_gbv_eur
    FROM ranked
    GROUP BY ALL
)
SELECT *, if(sum(gbv_eur) OVER () > 0, gbv_eur / sum(gbv_eur) OVER (), NULL) AS gbv_share FROM deciles
