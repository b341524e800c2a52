SELECT *, manufacturer || '||' || aircraft_model AS aircraft_model_key
FROM (
    SELECT airplane_id AS aircraft_id, trim(manufacturer, ' ') AS manufacturer, trim(airplane_model, ' ')
        AS aircraft_model
    FROM raw_aeroplanes
)
