-- uses: sensor_spells
SELECT sensor_id, detected_at, last_seen, zone, 'SENSOR_OFFLINE' AS anomaly_type, 'HIGH' AS severity
FROM sensor_spells
WHERE detected_at IS NOT NULL
