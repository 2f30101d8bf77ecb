-- uses: zone_live_stats, sensor_health_bands, upsert_container_state, resolve_anomalies
-- uses: deactivate_silent_sensors
WITH unresolved AS (
    SELECT anomaly_type, sensor_id, detected_at
    FROM anomalies SEMI JOIN (FROM resolve_anomalies WHERE NOT is_resolved) USING (id)
    UNION ALL SELECT anomaly_type, sensor_id, detected_at FROM detect_anomalies
    UNION ALL SELECT anomaly_type, sensor_id, detected_at FROM offline_sweep
), feed AS (
    SELECT *, row_number() OVER (ORDER BY detected_at DESC, sensor_id, anomaly_type) AS place,
           (epoch_us(TIMESTAMPTZ '2026-06-01 06:00:00Z') - epoch_us(detected_at)) / 1e6 AS waited,
           1 + (waited >= 60)::INT + (waited >= 3600)::INT AS unit
    FROM unresolved
)
SELECT 'kpi' AS panel, 'total_containers' AS item, count(*)::VARCHAR AS shown
FROM upsert_container_state
UNION ALL SELECT 'kpi', 'flagged_containers', count(*) FROM upsert_container_state WHERE is_flagged
UNION ALL SELECT 'kpi', 'open_anomalies', count(*) FROM unresolved
UNION ALL SELECT 'kpi', 'active_sensors', count(*) FROM deactivate_silent_sensors WHERE is_active
UNION ALL SELECT 'kpi', 'vessels_docked', count(*) FROM vessels
UNION ALL SELECT 'zone', zone, health FROM zone_live_stats
UNION ALL
SELECT 'sensor', sensor_id,
       concat_ws('/', battery_band, signal_band, if(is_active, status, 'OFFLINE'))
FROM sensor_health_bands JOIN deactivate_silent_sensors USING (sensor_id)
UNION ALL
SELECT 'feed', place,
       format('{}/{}/{}{} ago', anomaly_type, sensor_id,
              floor(waited / [1, 60, 3600][unit] + 0.5)::BIGINT, 'smh'[unit])
FROM feed WHERE place <= 20
