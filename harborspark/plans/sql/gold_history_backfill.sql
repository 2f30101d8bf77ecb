-- uses: assessed_readings, valid_requests
WITH raised AS (
    SELECT severity, received_at FROM detect_anomalies JOIN sensor_readings USING (seq)
), known AS (
    SELECT container_id, min(seen_at) AS seen_at, min(seen_at) FILTER (is_flagged) AS flagged_at
    FROM (SELECT container_id, is_flagged, TIMESTAMPTZ '-infinity' AS seen_at FROM containers
          UNION ALL
          SELECT container_id, is_anomaly, received_at FROM assessed_readings
          WHERE container_id <> '')
    GROUP BY container_id
), closed AS (
    SELECT min(if(is_resolved, TIMESTAMPTZ '-infinity', requested_at)) AS closed_at
    FROM anomalies LEFT JOIN valid_requests USING (id)
    GROUP BY id
), refreshes AS (
    SELECT snapshot_at, snapshot_at - INTERVAL 1 HOUR AS hour_ago
    FROM generate_series(TIMESTAMPTZ '2026-05-31 22:00:10Z', TIMESTAMPTZ '2026-06-01 06:00:00Z',
                         INTERVAL 10 SECOND) AS times (snapshot_at)
)
SELECT snapshot_at,
       (SELECT count(*) FROM sensor_readings
        WHERE received_at <= snapshot_at AND event_timestamp >= hour_ago) AS total_events_1h,
       (SELECT count(*) FROM known WHERE seen_at <= snapshot_at) AS total_containers,
       (SELECT count(*) FROM known WHERE flagged_at <= snapshot_at) AS flagged_containers,
       (SELECT count(*) FROM anomalies)
           + (SELECT count(*) FROM raised WHERE received_at <= snapshot_at) AS total_anomalies,
       (SELECT count(*) FROM anomalies WHERE severity = 'CRITICAL')
           + (SELECT count(*) FROM raised
              WHERE received_at <= snapshot_at AND severity = 'CRITICAL') AS critical_anomalies,
       (SELECT count(*) FROM closed WHERE closed_at <= snapshot_at) AS resolved_anomalies
FROM refreshes
