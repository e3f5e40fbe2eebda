WITH stats AS (
  SELECT vehicle_id,
         CASE WHEN count_if(isnan(engine_temperature)) > 0 THEN 'nan'::DOUBLE
              ELSE avg(CASE WHEN NOT isnan(engine_temperature) THEN engine_temperature END::DECIMAL(18,3))::DOUBLE END AS avg_temp,
         max(engine_temperature) AS max_temp,
         count_if(engine_temperature > 100)::BIGINT AS high_temp_events,
         CASE WHEN count_if(isnan(vehicle_speed)) > 0 THEN 'nan'::DOUBLE
              ELSE avg(CASE WHEN NOT isnan(vehicle_speed) THEN vehicle_speed END::DECIMAL(18,3))::DOUBLE END AS avg_speed,
         max(vehicle_speed) AS max_speed,
         min(fuel_level) AS min_fuel
  FROM vehicle_telemetry
  WHERE date_partition BETWEEN '2025-03-01' AND '2025-03-25'
  GROUP BY vehicle_id
)
SELECT *,
       CASE WHEN high_temp_events > 5 AND max_temp > 110 THEN 'URGENT'
            WHEN high_temp_events > 2 OR max_temp > 105 THEN 'HIGH'
            WHEN avg_temp > 95 THEN 'MEDIUM'
            ELSE 'LOW' END AS maintenance_priority
FROM stats
WHERE high_temp_events > 0 OR max_temp > 100 OR min_fuel < 10
ORDER BY high_temp_events DESC, max_temp DESC, vehicle_id ASC NULLS FIRST
