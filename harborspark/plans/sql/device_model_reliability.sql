WITH outages AS (
    SELECT (manufacturer, model, firmware_version) AS device, count(*) AS outages
    FROM anomalies JOIN sensors USING (sensor_id)
    WHERE anomaly_type = 'SENSOR_OFFLINE'
    GROUP BY ALL
)
SELECT manufacturer, model, firmware_version, count(DISTINCT sensor_id) AS sensor_count,
       count(DISTINCT sensor_id) FILTER (seq IS NOT NULL) AS reporting_sensors,
       count(seq) AS readings, count(*) FILTER (battery_level < 15) AS low_battery_readings,
       count(*) FILTER (equipment_status IN ('ERROR', 'OFFLINE')) AS fault_readings,
       count(*) FILTER (battery_level < 15 OR equipment_status IN ('ERROR', 'OFFLINE'))
           / nullif(count(seq), 0) AS trouble_share,
       coalesce(max(outages), 0) AS past_outages
FROM sensors
LEFT JOIN sensor_readings USING (sensor_id)
LEFT JOIN outages ON device IS NOT DISTINCT FROM (manufacturer, model, firmware_version)
GROUP BY ALL
