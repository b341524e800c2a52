-- A repair makes the mart equal to a full build.
SELECT * FROM growth_metrics_daily
