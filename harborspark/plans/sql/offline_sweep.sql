-- uses: upsert_sensor_state
SELECT sensor_id, TIMESTAMPTZ '2026-06-01 06:00:00Z' AS detected_at, last_seen, zone,
       'SENSOR_OFFLINE' AS anomaly_type, 'HIGH' AS severity,
       format('Sensor {} in zone {} has not reported for over 5 minutes.', sensor_id,
              coalesce(zone, 'None')) AS description
FROM upsert_sensor_state
WHERE is_active AND last_seen < TIMESTAMPTZ '2026-06-01 05:55:00Z'
