-- uses: container_displacement
WITH hits (seq, anomaly_type, severity, amount, threshold) AS (
    SELECT seq, 'HIGH_TEMPERATURE', 'CRITICAL', temperature, 85
    FROM sensor_readings WHERE temperature > 85
    UNION ALL
    SELECT seq, 'LOW_BATTERY', 'MEDIUM', battery_level, 15
    FROM sensor_readings WHERE battery_level < 15
    UNION ALL
    SELECT seq, 'SPEED_VIOLATION', 'HIGH', speed_kmh, 25
    FROM sensor_readings
    WHERE speed_kmh > 25 AND zone IN ('YARD_NORTH', 'YARD_SOUTH', 'GATE_ENTRY', 'GATE_EXIT',
                                      'WAREHOUSE_1', 'WAREHOUSE_2')
    UNION ALL
    SELECT seq, 'EQUIPMENT_ERROR', 'HIGH', NULL, NULL
    FROM sensor_readings WHERE equipment_status IN ('ERROR', 'OFFLINE')
    UNION ALL
    SELECT seq, 'INVALID_GPS', 'HIGH', latitude, NULL
    FROM sensor_readings
    WHERE latitude + longitude IS NOT NULL
      AND (latitude NOT BETWEEN 33 AND 34.5 OR longitude NOT BETWEEN -8.5 AND -7)
    UNION ALL
    SELECT seq, 'UNEXPECTED_MOVEMENT', 'HIGH', round(distance_m, 1), 200
    FROM container_displacement WHERE distance_m > 200
)
SELECT seq, anomaly_type, event_id, sensor_id, container_id, zone, severity,
       amount::VARCHAR::DECIMAL(12, 4) AS detected_value,
       threshold::DECIMAL(10, 4) AS threshold_value, event_timestamp AS detected_at
FROM hits JOIN sensor_readings USING (seq)
