SELECT 'freshness' AS area, table_name AS subject, DATE '2025-08-01' AS alert_date, age_hours AS observed
FROM source_freshness
WHERE status <> 'pass'
UNION ALL SELECT 'volume', 'orders', metric_date, drop_rate FROM order_volume_drop_alerts
UNION ALL SELECT 'integrity', 'orders', ingestion_date, affected_orders FROM referential_integrity_alerts
UNION ALL SELECT 'anomaly', metric_name, metric_date, metric_value FROM metric_anomaly_alerts
UNION ALL
SELECT 'schema', source_name, ingestion_date, count(DISTINCT file_id)
FROM schema_change_findings
WHERE action IN ('fail', 'hold')
GROUP BY source_name, ingestion_date
