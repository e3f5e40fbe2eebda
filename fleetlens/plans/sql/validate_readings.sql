SELECT *, len(violations) = 0 AS is_valid
FROM (
SELECT vehicle_id, "timestamp", engine_temperature, vehicle_speed, fuel_level, brake_status,
       location.latitude AS latitude, location.longitude AS longitude,
       list_filter([
         CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END,
         CASE WHEN "timestamp" IS NULL OR year(timezone('UTC', "timestamp")) < 2024 THEN 'timestamp' END,
         CASE WHEN engine_temperature IS NULL OR isnan(engine_temperature) OR engine_temperature < 70 OR engine_temperature > 120 THEN 'engine_temperature' END,
         CASE WHEN vehicle_speed IS NULL OR isnan(vehicle_speed) OR vehicle_speed < 0 OR vehicle_speed > 200 THEN 'vehicle_speed' END,
         CASE WHEN fuel_level IS NULL OR isnan(fuel_level) OR fuel_level < 0 OR fuel_level > 100 THEN 'fuel_level' END,
         CASE WHEN brake_status IS NULL THEN 'brake_status' END,
         CASE WHEN location.latitude IS NULL OR isnan(location.latitude) OR location.latitude < -90 OR location.latitude > 90 THEN 'latitude' END,
         CASE WHEN location.longitude IS NULL OR isnan(location.longitude) OR location.longitude < -180 OR location.longitude > 180 THEN 'longitude' END
       ], lambda x: x IS NOT NULL) AS violations
FROM vehicle_telemetry
)
