-- uses: event_store_load
SELECT seq, container_id, (row_number() OVER newest)::INT AS list_rank, event_id, sensor_id, zone,
       temperature_celsius, humidity, latitude, longitude, speed_kmh, battery_level,
       equipment_status, is_anomaly, event_timestamp
FROM event_store_load
WHERE container_id <> ''
WINDOW newest AS (PARTITION BY container_id ORDER BY event_timestamp DESC, seq DESC)
QUALIFY list_rank <= 50
