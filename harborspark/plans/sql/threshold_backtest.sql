-- uses: container_displacement
WITH trials (anomaly_type, threshold) AS (
    SELECT 'HIGH_TEMPERATURE', unnest([8, 30, 60, 85, 100])
    UNION ALL SELECT 'LOW_BATTERY', unnest([5, 10, 15, 25, 35])
    UNION ALL SELECT 'SPEED_VIOLATION', unnest([15, 20, 25, 30, 40])
    UNION ALL SELECT 'UNEXPECTED_MOVEMENT', unnest([50, 100, 200, 500, 1000])
)
SELECT anomaly_type, threshold, count(seq) AS anomaly_count,
       count(DISTINCT sensor_id) AS sensor_count,
       count(DISTINCT nullif(container_id, '')) AS container_count
FROM trials
LEFT JOIN (FROM sensor_readings LEFT JOIN container_displacement USING (seq, container_id))
    ON CASE anomaly_type
           WHEN 'HIGH_TEMPERATURE' THEN temperature > threshold
           WHEN 'LOW_BATTERY' THEN battery_level < threshold
           WHEN 'UNEXPECTED_MOVEMENT' THEN distance_m > threshold
           ELSE speed_kmh > threshold
                AND zone IN ('YARD_NORTH', 'YARD_SOUTH', 'GATE_ENTRY', 'GATE_EXIT',
                             'WAREHOUSE_1', 'WAREHOUSE_2') END
GROUP BY ALL
