-- Every column but alert_id, whose text is open.
SELECT *, CASE WHEN engine_temperature > 90 THEN 'HIGH_TEMPERATURE' WHEN vehicle_speed > 120 THEN 'SPEED_LIMIT' WHEN fuel_level < 20 THEN 'LOW_FUEL' END AS alert_type,
       CASE WHEN engine_temperature > 90 THEN 'High engine temperature: ' || replace(engine_temperature::VARCHAR, 'nan', 'NaN') || '°C' WHEN vehicle_speed > 120 THEN 'Speed limit exceeded: ' || replace(vehicle_speed::VARCHAR, 'nan', 'NaN') || ' km/h' WHEN fuel_level < 20 THEN 'Low fuel level: ' || replace(fuel_level::VARCHAR, 'nan', 'NaN') || '%' END AS alert_message,
       CASE WHEN engine_temperature > 90 THEN 'HIGH' WHEN vehicle_speed > 120 THEN 'MEDIUM' WHEN fuel_level < 20 THEN 'LOW' END AS severity
FROM (SELECT * FROM vehicle_telemetry
 WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND year(timezone('UTC', "timestamp")) >= 2024
   AND engine_temperature BETWEEN 70 AND 120 AND NOT isnan(engine_temperature)
   AND vehicle_speed BETWEEN 0 AND 200 AND NOT isnan(vehicle_speed)
   AND fuel_level BETWEEN 0 AND 100 AND NOT isnan(fuel_level)
   AND brake_status IS NOT NULL
   AND location.latitude BETWEEN -90 AND 90 AND NOT isnan(location.latitude)
   AND location.longitude BETWEEN -180 AND 180 AND NOT isnan(location.longitude)) AS valid
WHERE engine_temperature > 90 OR vehicle_speed > 120 OR fuel_level < 20
