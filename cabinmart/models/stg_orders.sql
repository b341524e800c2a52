SELECT * EXCLUDE (raw) FROM loaded_orders
