SELECT
    * EXCLUDE (raw),
    raw.ingested_at AS ingested_at,
    CASE
        WHEN order_id IS NULL THEN 'order_id_null'
        WHEN customer_id IS NULL THEN 'customer_id_null'
        WHEN trip_id IS NULL THEN 'trip_id_null'
        WHEN price_eur IS NULL THEN 'price_null'
        WHEN price_eur < 0 THEN 'price_negative'
        WHEN order_status NOT IN ('FINISHED', 'BOOKED', 'CANCELLED') THEN 'status_unlisted'
    END AS failed_test
FROM (SELECT DISTINCT * FROM loaded_orders)
