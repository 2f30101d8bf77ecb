-- uses: event_store_load, open_anomaly_feed
SELECT container_id, (row_number() OVER newest)::INT AS list_rank, event_id, sensor_id, zone,
       temperature_celsius, humidity, latitude, longitude, speed_kmh, battery_level,
       equipment_status, is_anomaly, event_timestamp
FROM (SELECT *, false AS is_appended FROM stored_events
      UNION ALL BY NAME SELECT *, true AS is_appended FROM event_store_load)
WHERE container_id <> ''
  AND (container_id IN ('XXXU0000000', 'NONE0000000')
       OR container_id IN (SELECT container_id FROM anomalies SEMI JOIN open_anomaly_feed USING (id)))
WINDOW newest AS (PARTITION BY container_id ORDER BY event_timestamp DESC, is_appended DESC, seq DESC)
QUALIFY list_rank <= 50
