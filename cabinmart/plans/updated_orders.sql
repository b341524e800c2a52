SELECT * FROM raw_orders ANTI JOIN order_updates USING (order_id)
UNION ALL
(SELECT DISTINCT ON (order_id) * EXCLUDE (update_id) FROM order_updates ORDER BY update_id DESC)
