-- uses: scheduled_readings AS sensor_readings, detect_anomalies, sensor_spells
WITH raised AS (
    SELECT run_at AS raised_at, sensor_readings.container_id
    FROM detect_anomalies JOIN sensor_readings USING (seq)
), flagged AS (
    SELECT container_id, raised_at FROM raised WHERE container_id <> ''
    UNION ALL SELECT container_id, TIMESTAMPTZ '-infinity' FROM containers WHERE is_flagged
)
SELECT run_at,
       (SELECT count(*) FROM sensor_readings WHERE sensor_readings.run_at = runs.run_at) AS new_events,
       (SELECT count(*) FROM raw_messages ANTI JOIN accepted_messages USING (seq)
        WHERE received_at > run_before AND received_at <= run_at) AS rejected_messages,
       (SELECT count(*) FROM raised WHERE raised_at = run_at) AS rule_anomalies,
       (SELECT count(*) FROM sensor_spells WHERE detected_at > run_before AND detected_at <= run_at)
           AS offline_anomalies,
       (SELECT count(*) FROM sensor_spells
        WHERE coalesce(since, '-infinity') <= run_at AND coalesce(ended, 'infinity') > run_at
          AND coalesce(detected_at, 'infinity') > run_at) AS active_sensors,
       (SELECT count(*) FROM anomalies WHERE NOT is_resolved)
           + (SELECT count(*) FROM raised WHERE raised_at <= run_at)
           + (SELECT count(*) FROM sensor_spells WHERE detected_at <= run_at) AS open_anomalies,
       (SELECT count(DISTINCT container_id) FROM flagged WHERE raised_at <= run_at)
           AS flagged_containers
FROM scheduled_runs AS runs
