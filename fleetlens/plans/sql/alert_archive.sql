SELECT alert_id, vehicle_id, "timestamp", alert_type, alert_message, severity,
       '2025' AS year, '04' AS month, '01' AS day
FROM vehicle_alerts
