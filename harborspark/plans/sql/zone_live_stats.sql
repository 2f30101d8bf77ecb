-- uses: upsert_sensor_state, event_store_load
SELECT fleet.zone, count(DISTINCT recent.sensor_id) AS active_sensors,
       count(seq) AS total_events_1h, avg(temperature_celsius) AS avg_temperature,
       max(temperature_celsius)::DOUBLE AS max_temperature, avg(battery_level) AS avg_battery_level,
       count(*) FILTER (is_anomaly) AS anomaly_count,
       CASE WHEN anomaly_count > 5 THEN 'danger' WHEN anomaly_count > 0 THEN 'warn' ELSE 'ok' END
           AS health
FROM upsert_sensor_state AS fleet
LEFT JOIN (FROM event_store_load WHERE event_timestamp >= TIMESTAMPTZ '2026-06-01 05:00:00Z')
    AS recent USING (sensor_id)
GROUP BY fleet.zone
