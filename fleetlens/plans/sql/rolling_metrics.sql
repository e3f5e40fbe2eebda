WITH b AS (
  SELECT epoch_us("timestamp") - (((epoch_us("timestamp") % 30000000) + 30000000) % 30000000) AS s1,
         vehicle_id, engine_temperature, vehicle_speed, fuel_level
  FROM vehicle_telemetry
  WHERE "timestamp" IS NOT NULL
), w AS (
  SELECT s1 AS ws, vehicle_id, engine_temperature, vehicle_speed, fuel_level FROM b
  UNION ALL
  SELECT s1 - 30000000 AS ws, vehicle_id, engine_temperature, vehicle_speed, fuel_level FROM b
), s AS (
  SELECT ws, vehicle_id,
         CASE WHEN count_if(isnan(vehicle_speed)) > 0 THEN 'nan'::DOUBLE ELSE avg(CASE WHEN NOT isnan(vehicle_speed) THEN vehicle_speed END::DECIMAL(18,3))::DOUBLE END AS avg_speed,
         max(vehicle_speed) AS max_speed,
         CASE WHEN count_if(isnan(engine_temperature)) > 0 THEN 'nan'::DOUBLE ELSE avg(CASE WHEN NOT isnan(engine_temperature) THEN engine_temperature END::DECIMAL(18,3))::DOUBLE END AS avg_temp,
         max(engine_temperature) AS max_temp,
         CASE WHEN count_if(isnan(fuel_level)) > 0 THEN 'nan'::DOUBLE ELSE avg(CASE WHEN NOT isnan(fuel_level) THEN fuel_level END::DECIMAL(18,3))::DOUBLE END AS avg_fuel
  FROM w
  GROUP BY ws, vehicle_id
)
SELECT to_timestamp(ws // 1000000) AS window_start, to_timestamp((ws + 60000000) // 1000000) AS window_end,
       vehicle_id, avg_speed, max_speed, avg_temp, max_temp, avg_fuel
FROM s
