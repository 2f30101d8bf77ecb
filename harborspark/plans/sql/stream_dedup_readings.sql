SELECT seq, event_id, sensor_id, event_timestamp, received_at
FROM sensor_readings
QUALIFY seq = min(seq) OVER (PARTITION BY event_id, sensor_id, event_timestamp)
