-- Every column but alert_id, whose text is open.
SELECT *, CASE WHEN engine_temperature > 90 THEN 'HIGH_TEMPERATURE' WHEN vehicle_speed > 120 THEN 'SPEED_LIMIT' WHEN fuel_level < 20 THEN 'LOW_FUEL' END AS alert_type,
       CASE WHEN engine_temperature > 90 THEN 'High engine temperature: ' || replace(engine_temperature::VARCHAR, 'nan', 'NaN') || '°C' WHEN vehicle_speed > 120 THEN 'Speed limit exceeded: ' || replace(vehicle_speed::VARCHAR, 'nan', 'NaN') || ' km/h' WHEN fuel_level < 20 THEN 'Low fuel level: ' || replace(fuel_level::VARCHAR, 'nan', 'NaN') || '%' END AS alert_message,
       CASE WHEN engine_temperature > 90 THEN 'HIGH' WHEN vehicle_speed > 120 THEN 'MEDIUM' WHEN fuel_level < 20 THEN 'LOW' END AS severity
FROM vehicle_telemetry
WHERE engine_temperature > 90 OR vehicle_speed > 120 OR fuel_level < 20
