-- uses: assessed_readings
SELECT ['hour_zone', 'hour', 'zone', 'all'][1 + grouping(hour_start, zone)] AS grain,
       hour_start, zone, count(*) AS readings, count(DISTINCT sensor_id) AS sensor_count,
       count(DISTINCT nullif(container_id, '')) AS container_count,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       avg(battery_level) AS avg_battery_level, count(*) FILTER (is_anomaly) AS anomalous_readings
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_start FROM assessed_readings)
GROUP BY CUBE (hour_start, zone)
HAVING readings > 0
