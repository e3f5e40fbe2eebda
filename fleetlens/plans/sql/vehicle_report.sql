WITH r AS (
  SELECT vehicle_id,
         CASE WHEN lower(trim(engine_temperature)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(engine_temperature), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(engine_temperature) AS DOUBLE) END AS t,
         CASE WHEN lower(trim(speed)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(speed), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(speed) AS DOUBLE) END AS s,
         CASE WHEN lower(trim(fuel_level)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(fuel_level), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(fuel_level) AS DOUBLE) END AS f
  FROM reading_exports
  WHERE vehicle_id IS NOT NULL
), c AS (
  SELECT vehicle_id, CASE WHEN NOT isnan(t) THEN t END AS t, CASE WHEN NOT isnan(s) THEN s END AS s, CASE WHEN NOT isnan(f) THEN f END AS f FROM r
), stats AS (
  SELECT vehicle_id, count(*)::BIGINT AS readings,
         avg(t::DECIMAL(18,3))::DOUBLE AS avg_temp, max(t) AS max_temp,
         avg(s::DECIMAL(18,3))::DOUBLE AS avg_speed, max(s) AS max_speed, min(f) AS min_fuel
  FROM c
  GROUP BY vehicle_id
), al AS (
  SELECT vehicle_id, count(*)::BIGINT AS alerts, count_if(severity = 'HIGH')::BIGINT AS high_alerts
  FROM vehicle_alerts
  WHERE vehicle_id IS NOT NULL
  GROUP BY vehicle_id
)
SELECT coalesce(stats.vehicle_id, al.vehicle_id) AS vehicle_id,
       coalesce(readings, 0)::BIGINT AS readings, avg_temp, max_temp, avg_speed, max_speed, min_fuel,
       coalesce(alerts, 0)::BIGINT AS alerts, coalesce(high_alerts, 0)::BIGINT AS high_alerts
FROM stats FULL OUTER JOIN al ON stats.vehicle_id = al.vehicle_id
