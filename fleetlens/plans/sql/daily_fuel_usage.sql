SELECT vehicle_id, date_partition,
       CASE WHEN count_if(isnan(vehicle_speed)) > 0 THEN 'nan'::DOUBLE
            ELSE avg(CASE WHEN NOT isnan(vehicle_speed) THEN vehicle_speed END::DECIMAL(18,3))::DOUBLE END AS avg_speed,
       CASE WHEN count_if(isnan(fuel_level)) > 0 THEN 'nan'::DOUBLE
            ELSE avg(CASE WHEN NOT isnan(fuel_level) THEN fuel_level END::DECIMAL(18,3))::DOUBLE END AS avg_fuel,
       count(*)::BIGINT AS readings_count,
       max(fuel_level) - min(fuel_level) AS fuel_consumption
FROM vehicle_telemetry
WHERE date_partition BETWEEN '2025-03-20' AND '2025-03-25'
GROUP BY vehicle_id, date_partition
HAVING count(*) > 100
ORDER BY date_partition ASC NULLS FIRST, vehicle_id ASC NULLS FIRST
