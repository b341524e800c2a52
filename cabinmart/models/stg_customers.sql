SELECT
    customer_id,
    trim(full_name, ' ') AS customer_name,
    customer_group_id,
    lower(trim(email, ' ')) AS email,
    trim(phone_number, ' ') AS phone_number
FROM raw_customers
