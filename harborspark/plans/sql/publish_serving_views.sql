-- uses: zone_live_stats, sensor_health, all_anomalies, upsert_container_state
SELECT 'sensor_events' AS name, 'table' AS kind, count(*) AS row_count FROM sensor_readings
UNION ALL SELECT 'sensors', 'table', count(*) FROM upsert_sensor_state
UNION ALL SELECT 'containers', 'table', count(*) FROM upsert_container_state
UNION ALL SELECT 'vessels', 'table', count(*) FROM vessels
UNION ALL SELECT 'anomalies', 'table', count(*) FROM all_anomalies
UNION ALL SELECT 'v_live_sensor_stats', 'view', count(*) FROM zone_live_stats
UNION ALL SELECT 'v_sensor_health', 'view', count(*) FROM sensor_health
UNION ALL SELECT 'v_vessel_status', 'view', count(*) FROM vessels
UNION ALL
SELECT 'v_container_positions', 'view', count(*)
FROM upsert_container_state WHERE last_seen >= TIMESTAMPTZ '2026-06-01 05:45:00Z'
UNION ALL
SELECT 'v_anomaly_summary', 'view', count(DISTINCT (anomaly_type, severity, zone))
FROM all_anomalies WHERE detected_at >= TIMESTAMPTZ '2026-05-31 06:00:00Z'
