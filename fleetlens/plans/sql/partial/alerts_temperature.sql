-- Every column but alert_id, whose text is open.
SELECT *, CASE WHEN engine_temperature > 90 THEN 'HIGH_TEMPERATURE' END AS alert_type,
       CASE WHEN engine_temperature > 90 THEN 'High engine temperature: ' || replace(engine_temperature::VARCHAR, 'nan', 'NaN') || '°C' END AS alert_message,
       CASE WHEN engine_temperature > 90 THEN 'HIGH' END AS severity
FROM vehicle_telemetry
WHERE engine_temperature > 90
