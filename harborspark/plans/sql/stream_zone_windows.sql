SELECT window_start, zone, count(*) AS readings, count(*) FILTER (temperature > 85) AS overheated,
       count(*) FILTER (battery_level < 15) AS low_battery, avg(temperature) AS avg_temperature,
       max(temperature) AS max_temperature, avg(battery_level) AS avg_battery_level
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp)
                    - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM sensor_readings)
GROUP BY ALL
