SELECT vehicle_id,
       CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?$') THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|\+00:00)$') THEN "timestamp" ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ) END AS "timestamp",
       CASE WHEN lower(trim(engine_temperature)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(engine_temperature), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(engine_temperature) AS DOUBLE) END AS engine_temperature,
       CASE WHEN lower(trim(speed)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(speed), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(speed) AS DOUBLE) END AS vehicle_speed,
       CASE WHEN lower(trim(fuel_level)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(fuel_level), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(fuel_level) AS DOUBLE) END AS fuel_level,
       CASE WHEN lower(trim(latitude)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
       CASE WHEN lower(trim(longitude)) = 'nan' THEN 'nan'::DOUBLE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude
FROM reading_exports
