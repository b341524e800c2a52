WITH old_bags AS (
    SELECT order_id, list(fact ORDER BY fact) AS old, sum(gross_booking_value_eur) AS old_value
    FROM fct_orders AS fact
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
new_bags AS (
    SELECT order_id, list(fact ORDER BY fact) AS new, sum(gross_booking_value_eur) AS new_value
    FROM fct_orders_upsert AS fact
    GROUP BY order_id
)
SELECT
    order_id,
    CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    coalesce(len(old), 0) AS rows_before,
    coalesce(len(new), 0) AS rows_after,
    CASE WHEN rows_before = 1 AND rows_after = 1 THEN array_to_string(
        [
            name FOR name IN list_sort(json_keys(to_json(old[1])))
            IF json_extract_string(to_json(old[1]), name) IS DISTINCT FROM json_extract_string(to_json(new[1]), name)
        ],
        ','
    ) END AS changed_columns,
    (coalesce(new_value, 0) - coalesce(old_value, 0))::DECIMAL(28, 2) AS gbv_change_eur
FROM old_bags
FULL JOIN new_bags USING (order_id)
WHERE old IS DISTINCT FROM new
