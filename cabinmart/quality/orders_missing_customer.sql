SELECT * FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
