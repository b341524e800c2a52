SELECT
    day + age::INTEGER AS metric_date,
    count(DISTINCT customer_id) FILTER (age = 0) AS dau,
    count(DISTINCT customer_id) FILTER (age < 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d,
    dau / active_30d AS stickiness
FROM (SELECT *, unnest(range(30)) AS age FROM active_customer_days)
WHERE metric_date <= (SELECT max(day) FROM active_customer_days)
GROUP BY metric_date
