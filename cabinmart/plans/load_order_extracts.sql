WITH order_lines AS (
    SELECT file_id, ingestion_date, run_id, lines[1] AS header, unnest(records) AS record
    FROM delivered_files
    JOIN ingest_daily_extracts USING (source_name, ingestion_date, run_id)
    WHERE source_name = 'order' AND status = 'loaded'
),
split AS (
    SELECT
        *,
        [
            [
                nullif(if(regexp_full_match(field, '"(?:[^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN [header, record]
        ] AS parts
    FROM order_lines
)
SELECT
    try_cast(regexp_extract(fields[list_position(names, 'Order ID')], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_id,
    try_cast(regexp_extract(fields[list_position(names, 'Customer ID')], '^ *([+-]?\d+) *$', 1) AS BIGINT)
        AS customer_id,
    try_cast(regexp_extract(fields[list_position(names, 'Trip ID')], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS trip_id,
    fields[list_position(names, 'Price (EUR)')] AS price_eur,
    fields[list_position(names, 'Seat No')] AS seat_no,
    fields[list_position(names, 'Status')] AS status,
    fields[list_position(names, 'Sales Channel')] AS sales_channel,
    file_id,
    ingestion_date,
    run_id
FROM (SELECT *, parts[1] AS names, parts[2] AS fields FROM split)
