SELECT first(seq ORDER BY event_timestamp, seq) AS first_seq, sensor_id, temperature,
       min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(DISTINCT event_timestamp) AS distinct_times
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_timestamp, seq)
          - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY event_timestamp, seq)
          AS run
      FROM sensor_readings WHERE temperature IS NOT NULL)
GROUP BY sensor_id, temperature, run
HAVING distinct_times >= 6 AND ended_at >= started_at + INTERVAL 30 MINUTE
