-- uses: upsert_sensor_state
SELECT sensor_id, sensor_type, zone, manufacturer, model, avg(battery) AS avg_battery,
       min(battery)::DOUBLE AS min_battery, avg(dbm) AS avg_signal,
       max(event_timestamp) AS last_heartbeat,
       (epoch_us(TIMESTAMPTZ '2026-06-01 06:00:00Z') - epoch_us(max(event_timestamp))) / 6e7
           AS minutes_since_last,
       count(event_timestamp) AS events_last_hour, is_active
FROM upsert_sensor_state
LEFT JOIN (SELECT sensor_id, event_timestamp, battery_level::VARCHAR::DECIMAL(5, 2) AS battery,
                  signal_strength::VARCHAR::DECIMAL(7, 2) AS dbm
           FROM sensor_readings
           WHERE event_timestamp > TIMESTAMPTZ '2026-06-01 05:00:00Z') USING (sensor_id)
GROUP BY ALL
