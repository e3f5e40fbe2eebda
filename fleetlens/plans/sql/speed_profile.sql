SELECT CASE WHEN vehicle_speed IS NULL OR isnan(vehicle_speed) THEN NULL
            ELSE (floor(vehicle_speed / 10) * 10)::BIGINT END AS speed_range,
       count(*)::BIGINT AS frequency,
       CASE WHEN count_if(isnan(fuel_level)) > 0 THEN 'nan'::DOUBLE
            ELSE avg(CASE WHEN NOT isnan(fuel_level) THEN fuel_level END::DECIMAL(18,3))::DOUBLE END AS avg_fuel_level,
       CASE WHEN count_if(isnan(engine_temperature)) > 0 THEN 'nan'::DOUBLE
            ELSE avg(CASE WHEN NOT isnan(engine_temperature) THEN engine_temperature END::DECIMAL(18,3))::DOUBLE END AS avg_engine_temp
FROM vehicle_telemetry
WHERE date_partition BETWEEN '2025-03-20' AND '2025-03-25'
  AND vehicle_id IN ('VIN-123456789', 'VIN-987654321')
GROUP BY 1
ORDER BY speed_range ASC NULLS LAST
