WITH v AS (
  SELECT vehicle_id, 'engine_temperature' AS sensor, engine_temperature AS value FROM vehicle_telemetry
  UNION ALL SELECT vehicle_id, 'vehicle_speed', vehicle_speed FROM vehicle_telemetry
  UNION ALL SELECT vehicle_id, 'fuel_level', fuel_level FROM vehicle_telemetry
), f AS (
  SELECT * FROM v WHERE vehicle_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), q AS (
  SELECT vehicle_id, sensor, count(*)::BIGINT AS n,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM f
  GROUP BY vehicle_id, sensor
)
SELECT q.vehicle_id, q.sensor, n, q1, median, q3,
       min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS lower_whisker,
       max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS upper_whisker,
       count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count
FROM f JOIN q ON f.vehicle_id = q.vehicle_id AND f.sensor = q.sensor
GROUP BY q.vehicle_id, q.sensor, n, q1, median, q3
