SELECT date_partition,
       (DATE '2025-04-01' - CAST(date_partition AS DATE))::INTEGER AS age_days,
       CASE WHEN DATE '2025-04-01' - CAST(date_partition AS DATE) < 7 THEN 'hot'
            WHEN DATE '2025-04-01' - CAST(date_partition AS DATE) < 14 THEN 'cold'
            ELSE 'expired' END AS tier,
       count(*)::BIGINT AS readings
FROM vehicle_telemetry
WHERE date_partition IS NOT NULL
GROUP BY date_partition
