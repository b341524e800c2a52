WITH started AS (
    WITH order_updates AS (SELECT * FROM order_updates WHERE false),
    trip_updates AS (SELECT * FROM trip_updates WHERE false)
    SELECT *, NULL::DATE AS last_run_date FROM ({growth_of_merged_facts})
),
first_run AS (
    WITH order_updates AS (SELECT * FROM order_updates WHERE ingested_at < '2025-08-08'),
    trip_updates AS (SELECT * FROM trip_updates WHERE ingested_at < '2025-08-08')
    SELECT *, DATE '2025-08-07' AS last_run_date FROM ({growth_of_merged_facts}) WHERE metric_date >= '2025-07-31'
),
second_run AS (
    SELECT *, DATE '2025-08-14' AS last_run_date FROM ({growth_of_merged_facts}) WHERE metric_date >= '2025-08-07'
)
SELECT * FROM second_run
UNION ALL
SELECT * FROM first_run ANTI JOIN second_run USING (metric_date)
UNION ALL
SELECT * FROM started ANTI JOIN first_run USING (metric_date) ANTI JOIN second_run USING (metric_date)
