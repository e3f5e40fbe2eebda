SELECT *
FROM vehicle_telemetry
WHERE date_partition BETWEEN '2025-03-20' AND '2025-03-25'
  AND vehicle_id IN ('VIN-123456789', 'VIN-987654321')
