SELECT * FROM vehicle_telemetry
