SELECT
    aircraft_id,
    month::DATE AS month_start,
    sum(epoch_us(least(until, month + INTERVAL 1 MONTH)) - epoch_us(greatest(since, month))) / 3.6e9 AS busy_hours,
    busy_hours / (24 * day(last_day(month))) AS utilisation
FROM (
    SELECT *, unnest(range(date_trunc('month', since)::TIMESTAMP, until, INTERVAL 1 MONTH)) AS month
    FROM aircraft_stretches
    WHERE busy
)
GROUP BY aircraft_id, month
