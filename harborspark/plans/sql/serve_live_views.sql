-- uses: upsert_container_state, deactivate_silent_sensors, resolve_anomalies
WITH stages (stage, as_of) AS (
    VALUES ('before', TIMESTAMPTZ '2026-05-31 22:00:00Z'), ('after', TIMESTAMPTZ '2026-06-01 06:00:00Z')
), events AS (
    SELECT unnest(['before', 'after']) AS stage, * FROM stored_events
    UNION ALL BY NAME SELECT 'after' AS stage, * FROM event_store_load
), fleet AS (
    SELECT 'before' AS stage, * FROM sensors
    UNION ALL BY NAME SELECT 'after' AS stage, * FROM deactivate_silent_sensors
), cargo AS (
    SELECT 'before' AS stage, * FROM containers
    UNION ALL BY NAME SELECT 'after' AS stage, * FROM upsert_container_state
), raised AS (
    SELECT 'before' AS stage, anomaly_type, severity, zone, detected_at, is_resolved FROM anomalies
    UNION ALL
    SELECT 'after', anomaly_type, severity, zone, detected_at, resolve_anomalies.is_resolved
    FROM anomalies JOIN resolve_anomalies USING (id)
    UNION ALL SELECT 'after', anomaly_type, severity, zone, detected_at, false FROM detect_anomalies
    UNION ALL SELECT 'after', anomaly_type, severity, zone, detected_at, false FROM offline_sweep
), recent AS (
    SELECT stage, sensor_id, event_timestamp, is_anomaly,
           event_timestamp > as_of - INTERVAL 1 HOUR AS is_within
    FROM events JOIN stages USING (stage)
    WHERE event_timestamp >= as_of - INTERVAL 1 HOUR
)
SELECT stage, 'v_live_sensor_stats' AS view_name, coalesce(zone, '') AS item,
       count(event_timestamp) AS total, count(*) FILTER (is_anomaly) AS marked,
       NULL::TIMESTAMPTZ AS latest_at
FROM fleet LEFT JOIN recent USING (stage, sensor_id) GROUP BY stage, zone
UNION ALL
SELECT stage, 'v_sensor_health', sensor_id, count(*) FILTER (is_within), is_active::BIGINT,
       max(event_timestamp) FILTER (is_within)
FROM fleet LEFT JOIN recent USING (stage, sensor_id) GROUP BY stage, sensor_id, is_active
UNION ALL
SELECT stage, 'v_container_positions', container_id, 1, is_flagged::BIGINT, last_seen
FROM cargo JOIN stages USING (stage) WHERE last_seen >= as_of - INTERVAL 15 MINUTE
UNION ALL
SELECT stage, 'v_vessel_status', vessel_id, count(container_id), count(*) FILTER (is_flagged), NULL
FROM (SELECT unnest(['before', 'after']) AS stage, vessel_id FROM vessels)
LEFT JOIN cargo USING (stage, vessel_id) GROUP BY stage, vessel_id
UNION ALL
SELECT stage, 'v_anomaly_summary', concat_ws('/', anomaly_type, severity, coalesce(zone, '')),
       count(*), count(*) FILTER (NOT is_resolved), max(detected_at)
FROM raised JOIN stages USING (stage) WHERE detected_at >= as_of - INTERVAL 24 HOUR
GROUP BY stage, anomaly_type, severity, zone
