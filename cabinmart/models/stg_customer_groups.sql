SELECT
    group_id AS customer_group_id,
    trim(group_type, ' ') AS customer_group_type,
    trim(group_name, ' ') AS customer_group_name,
    trim(registry_number, ' ') AS registry_number
FROM raw_customer_groups
