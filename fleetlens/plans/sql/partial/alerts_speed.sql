-- Every column but alert_id, whose text is open.
SELECT *, CASE WHEN vehicle_speed > 120 THEN 'SPEED_LIMIT' END AS alert_type,
       CASE WHEN vehicle_speed > 120 THEN 'Speed limit exceeded: ' || replace(vehicle_speed::VARCHAR, 'nan', 'NaN') || ' km/h' END AS alert_message,
       CASE WHEN vehicle_speed > 120 THEN 'MEDIUM' END AS severity
FROM vehicle_telemetry
WHERE vehicle_speed > 120
