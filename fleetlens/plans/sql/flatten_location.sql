SELECT vehicle_id, "timestamp", engine_temperature, vehicle_speed, fuel_level, brake_status,
       location.latitude AS latitude, location.longitude AS longitude, year, month, day
FROM vehicle_telemetry
