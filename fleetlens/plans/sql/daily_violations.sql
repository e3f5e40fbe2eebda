SELECT vehicle_id, date_partition,
       count(*)::BIGINT AS total_readings,
       count_if(engine_temperature > 95)::BIGINT AS high_temp_count,
       count_if(vehicle_speed > 120)::BIGINT AS speeding_count,
       count_if(fuel_level < 20)::BIGINT AS low_fuel_count,
       (count_if(engine_temperature > 95) + count_if(vehicle_speed > 120) + count_if(fuel_level < 20))::BIGINT AS total_anomalies
FROM vehicle_telemetry
WHERE date_partition BETWEEN '2025-03-20' AND '2025-03-25'
GROUP BY vehicle_id, date_partition
HAVING total_anomalies > 5
ORDER BY total_anomalies DESC, vehicle_id ASC NULLS FIRST, date_partition ASC NULLS FIRST
