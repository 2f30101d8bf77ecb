-- uses: accepted_messages AS sensor_readings, upsert_container_state, sensor_spells
SELECT (SELECT count(*) FROM sensor_readings) AS stored_events,
       (SELECT count(*) FROM raw_messages ANTI JOIN sensor_readings USING (seq))
           AS rejected_messages,
       (SELECT count(*) FROM upsert_container_state) AS total_containers,
       (SELECT count(*) FROM upsert_container_state WHERE is_flagged) AS flagged_containers,
       (SELECT count(*) FROM detect_anomalies) AS rule_anomalies,
       count(*) FILTER (fired) AS offline_anomalies,
       offline_anomalies + (SELECT count(*) FROM detect_anomalies)
           + (SELECT count(*) FROM anomalies WHERE NOT is_resolved) AS open_anomalies,
       count(*) FILTER (ended IS NULL AND fired IS NOT TRUE) AS active_sensors,
       (SELECT count(*) FROM vessels) AS vessels_docked
FROM (SELECT ended, detected_at <= TIMESTAMPTZ '2026-06-01 01:00:00Z' AS fired FROM sensor_spells)
