-- uses: detect_anomalies, container_displacement
SELECT seq, anomaly_type,
       md5(concat_ws('|', r.event_id, seq, anomaly_type))::UUID::VARCHAR AS anomaly_id,
       CASE anomaly_type
           WHEN 'HIGH_TEMPERATURE'
           THEN format('Temperature {}°C exceeds threshold 85.0°C', temperature::VARCHAR)
           WHEN 'INVALID_GPS'
           THEN format('GPS ({}, {}) outside port bounds.', latitude::VARCHAR, longitude::VARCHAR)
           WHEN 'EQUIPMENT_ERROR' THEN format('Equipment reported status: {}', equipment_status)
           WHEN 'LOW_BATTERY'
           THEN format('Sensor {} battery at {:.1f}% (threshold 15.0%)', r.sensor_id, battery_level)
           WHEN 'SPEED_VIOLATION'
           THEN format('Speed {} km/h exceeds limit 25.0 km/h in {}', speed_kmh::VARCHAR, r.zone)
           ELSE format('Container {} moved {} m unexpectedly.', r.container_id,
                       round_even(distance_m, 0)::BIGINT)
       END AS description
FROM detect_anomalies
JOIN sensor_readings AS r USING (seq)
LEFT JOIN container_displacement USING (seq)
