-- uses: accepted_messages AS sensor_readings, detect_anomalies
SELECT seq, event_id, sensor_id, container_id, event_timestamp, received_at AS processed_at,
       raised IS NOT NULL AS is_anomaly, coalesce(raised, '') AS anomaly_types
FROM sensor_readings
LEFT JOIN (SELECT seq, string_agg(anomaly_type, ',' ORDER BY anomaly_type) AS raised
           FROM detect_anomalies GROUP BY seq) USING (seq)
