WITH members AS (
    SELECT customer_id, date_trunc('month', min(day))::DATE AS cohort_month
    FROM active_customer_days GROUP BY customer_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, day)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS retained_customers,
    retained_customers / cohort_size AS retention_rate
FROM active_customer_days
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members) USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
