SELECT alert_type, count(*)::BIGINT AS alert_count
FROM vehicle_alerts
WHERE alert_type IS NOT NULL
GROUP BY alert_type
ORDER BY alert_count DESC, alert_type ASC
