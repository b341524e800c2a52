WITH raw_orders AS (SELECT * FROM updated_orders),
raw_trips AS (SELECT * FROM updated_trips)
SELECT * FROM ({fct_trips}) WHERE trip_id IS NOT NULL
