SELECT COLUMNS('^customer_(id|name|group)'), email, phone_number, customer_segment, COLUMNS('^lifetime_')
FROM dim_customer
