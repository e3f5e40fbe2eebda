SELECT vehicle_id, count(*)::BIGINT AS alert_count
FROM vehicle_alerts
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
ORDER BY alert_count DESC, vehicle_id ASC
