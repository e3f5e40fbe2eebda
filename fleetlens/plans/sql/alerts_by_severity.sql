SELECT severity, count(*)::BIGINT AS alert_count
FROM vehicle_alerts
WHERE severity IS NOT NULL
GROUP BY severity
ORDER BY alert_count DESC, severity ASC
