SELECT aircraft_id, since AS free_from_utc, until AS free_until_utc, (epoch_us(until) - epoch_us(since)) / 3.6e9
    AS free_hours
FROM aircraft_stretches
WHERE NOT busy AND free_hours >= 24
