SELECT alert_id, vehicle_id, "timestamp", alert_type, alert_message, severity,
       strftime(timezone('UTC', "timestamp"), '%Y') AS year,
       strftime(timezone('UTC', "timestamp"), '%m') AS month,
       strftime(timezone('UTC', "timestamp"), '%d') AS day
FROM vehicle_alerts
