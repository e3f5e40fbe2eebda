WITH stats AS (
  SELECT vehicle_id,
         CASE WHEN count_if(isnan(engine_temperature)) > 0 THEN 'nan'::DOUBLE
              ELSE avg(CASE WHEN NOT isnan(engine_temperature) THEN engine_temperature END::DECIMAL(18,3))::DOUBLE END AS avg_temp,
         max(engine_temperature) AS max_temp,
         min(engine_temperature) AS min_temp,
         stddev_samp(engine_temperature) AS std_temp
  FROM vehicle_telemetry
  WHERE date_partition = '2025-03-25'
  GROUP BY vehicle_id
)
SELECT * FROM stats
WHERE max_temp > 105 OR std_temp > 10
ORDER BY max_temp DESC, vehicle_id ASC NULLS FIRST
LIMIT 20
