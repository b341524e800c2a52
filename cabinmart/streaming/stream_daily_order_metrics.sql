SELECT * FROM daily_order_metrics
