-- Every column but alert_id, whose text is open.
SELECT *, CASE WHEN fuel_level < 20 THEN 'LOW_FUEL' END AS alert_type,
       CASE WHEN fuel_level < 20 THEN 'Low fuel level: ' || replace(fuel_level::VARCHAR, 'nan', 'NaN') || '%' END AS alert_message,
       CASE WHEN fuel_level < 20 THEN 'LOW' END AS severity
FROM vehicle_telemetry
WHERE fuel_level < 20
