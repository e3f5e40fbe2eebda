SELECT 'vehicle-telemetry-alerts' AS topic, alert_id, vehicle_id, "timestamp", alert_type, alert_message, severity, date_partition
FROM vehicle_alerts
UNION ALL
SELECT 'vehicle-critical-alerts' AS topic, alert_id, vehicle_id, "timestamp", alert_type, alert_message, severity, date_partition
FROM vehicle_alerts
WHERE severity = 'HIGH'
