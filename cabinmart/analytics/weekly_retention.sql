WITH weeks AS (
    SELECT DISTINCT customer_id, date_trunc('week', day)::DATE AS week_start FROM active_customer_days
),
present AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY customer_id) AS is_new FROM weeks
),
expected AS (
    SELECT customer_id, week_start + 7 AS week_start, true AS was_active FROM weeks
)
SELECT
    week_start,
    count(is_new) AS wau,
    count(*) FILTER (is_new) AS new_customers,
    count(is_new) FILTER (was_active) AS retained_customers,
    wau - new_customers - retained_customers AS returning_customers,
    count(*) FILTER (is_new IS NULL) AS lost_customers,
    retained_customers / nullif(count(was_active), 0) AS retention_rate
FROM present
FULL JOIN expected USING (customer_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM weeks)
GROUP BY week_start
