WITH r AS (SELECT date_partition, count(*) AS c FROM vehicle_telemetry GROUP BY date_partition),
     a AS (SELECT date_partition, count(*) AS c FROM vehicle_alerts GROUP BY date_partition)
SELECT coalesce(r.date_partition, a.date_partition) AS date_partition,
       coalesce(r.c, 0)::BIGINT AS readings,
       coalesce(a.c, 0)::BIGINT AS alerts
FROM r FULL OUTER JOIN a ON r.date_partition IS NOT DISTINCT FROM a.date_partition
