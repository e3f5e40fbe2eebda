WITH r AS (
  SELECT vehicle_id,
         CASE WHEN lower(trim(engine_temperature)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(engine_temperature), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(engine_temperature) AS DOUBLE) END AS t,
         CASE WHEN lower(trim(speed)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(speed), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(speed) AS DOUBLE) END AS s,
         CASE WHEN lower(trim(fuel_level)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(fuel_level), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(fuel_level) AS DOUBLE) END AS f
  FROM reading_exports
  WHERE vehicle_id IS NOT NULL
), c AS (
  SELECT vehicle_id, CASE WHEN NOT isnan(t) THEN t END AS t, CASE WHEN NOT isnan(s) THEN s END AS s, CASE WHEN NOT isnan(f) THEN f END AS f FROM r
)
SELECT vehicle_id,
       round_even((avg(t::DECIMAL(18,3))::DOUBLE) * 100, 0) / 100 AS avg_temp, round_even((max(t)) * 100, 0) / 100 AS max_temp, round_even((min(t)) * 100, 0) / 100 AS min_temp,
       round_even((avg(s::DECIMAL(18,3))::DOUBLE) * 100, 0) / 100 AS avg_speed, round_even((max(s)) * 100, 0) / 100 AS max_speed, round_even((min(s)) * 100, 0) / 100 AS min_speed,
       round_even((avg(f::DECIMAL(18,3))::DOUBLE) * 100, 0) / 100 AS avg_fuel, round_even((max(f)) * 100, 0) / 100 AS max_fuel, round_even((min(f)) * 100, 0) / 100 AS min_fuel
FROM c
GROUP BY vehicle_id
