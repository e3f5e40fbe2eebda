WITH c AS (
  SELECT floor((CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(latitude) AS DECIMAL(24,12)) END) * 100)::BIGINT AS lat_cell,
         floor((CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(longitude) AS DECIMAL(24,12)) END) * 100)::BIGINT AS lon_cell
  FROM reading_exports
)
SELECT lat_cell, lon_cell, count(*)::BIGINT AS readings
FROM c
WHERE lat_cell IS NOT NULL AND lon_cell IS NOT NULL
GROUP BY lat_cell, lon_cell
