SELECT *
FROM vehicle_telemetry
WHERE "timestamp" IS NOT NULL AND engine_temperature IS NOT NULL AND NOT isnan(engine_temperature)
