WITH v AS (
  SELECT DISTINCT 'year' AS column_name, year AS value FROM vehicle_telemetry WHERE year IS NOT NULL
  UNION ALL SELECT DISTINCT 'month', month FROM vehicle_telemetry WHERE month IS NOT NULL
  UNION ALL SELECT DISTINCT 'day', day FROM vehicle_telemetry WHERE day IS NOT NULL
  UNION ALL SELECT DISTINCT 'date_partition', date_partition FROM vehicle_telemetry WHERE date_partition IS NOT NULL
  UNION ALL SELECT DISTINCT 'alert_type', alert_type FROM vehicle_alerts WHERE alert_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'severity', severity FROM vehicle_alerts WHERE severity IS NOT NULL
)
SELECT column_name, value, (count(*) OVER (PARTITION BY column_name))::BIGINT AS n_distinct
FROM v
