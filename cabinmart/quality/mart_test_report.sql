WITH key_counts (model_name, column_name, nulls, repeated) AS (
    SELECT 'dim_customer', 'customer_id', sum(n) FILTER (id IS NULL), count(id) FILTER (n > 1)
    FROM (SELECT customer_id AS id, count(*) AS n FROM dim_customer GROUP BY id)
    UNION ALL
    SELECT 'dim_aircraft', 'aircraft_id', sum(n) FILTER (id IS NULL), count(id) FILTER (n > 1)
    FROM (SELECT aircraft_id AS id, count(*) AS n FROM dim_aircraft GROUP BY id)
    UNION ALL
    SELECT 'dim_route', 'route_id', sum(n) FILTER (id IS NULL), count(id) FILTER (n > 1)
    FROM (SELECT route_id AS id, count(*) AS n FROM dim_route GROUP BY id)
    UNION ALL
    SELECT 'fct_orders', 'order_id', sum(n) FILTER (id IS NULL), count(id) FILTER (n > 1)
    FROM (SELECT order_id AS id, count(*) AS n FROM fct_orders GROUP BY id)
    UNION ALL
    SELECT 'fct_trips', 'trip_id', sum(n) FILTER (id IS NULL), count(id) FILTER (n > 1)
    FROM (SELECT trip_id AS id, count(*) AS n FROM fct_trips GROUP BY id)
    UNION ALL
    SELECT 'growth_metrics_daily', 'metric_date', sum(n) FILTER (id IS NULL), count(id) FILTER (n > 1)
    FROM (SELECT metric_date AS id, count(*) AS n FROM growth_metrics_daily GROUP BY id)
),
counted (model_name, column_name, test_name, severity, failures) AS (
    SELECT model_name, column_name, 'not_null', 'error', coalesce(nulls, 0)::BIGINT FROM key_counts
    UNION ALL SELECT model_name, column_name, 'unique', 'error', repeated FROM key_counts
    UNION ALL SELECT 'dim_aircraft', 'max_seats', 'not_null', 'error', count(*)
    FROM dim_aircraft WHERE max_seats IS NULL
    UNION ALL SELECT 'dim_aircraft', 'max_seats', 'non_negative', 'error', count(*)
    FROM dim_aircraft WHERE max_seats < 0
    UNION ALL SELECT 'fct_orders', 'price_eur', 'not_null', 'error', count(*) FROM fct_orders WHERE price_eur IS NULL
    UNION ALL SELECT 'fct_orders', 'price_eur', 'non_negative', 'error', count(*) FROM fct_orders WHERE price_eur < 0
    UNION ALL
    SELECT 'fct_trips', 'booked_occupancy_rate', 'percentage_between_zero_and_one', 'warn', count(*)
    FROM fct_trips WHERE booked_occupancy_rate NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'growth_metrics_daily', 'cancellation_rate', 'percentage_between_zero_and_one', 'error', count(*)
    FROM growth_metrics_daily WHERE cancellation_rate NOT BETWEEN 0 AND 1
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted
