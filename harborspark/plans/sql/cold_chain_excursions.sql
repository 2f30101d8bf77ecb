WITH sides AS (
    SELECT seq, container_id, event_timestamp, temperature,
           CASE WHEN temperature > 8 THEN 'warm' WHEN temperature < 0 THEN 'cold' END AS side
    FROM sensor_readings JOIN containers USING (container_id)
    WHERE container_type = 'reefer' AND container_id <> '' AND temperature IS NOT NULL
), runs AS (
    SELECT *, lead(event_timestamp) OVER series AS next_at,
           row_number() OVER series - row_number() OVER (
               PARTITION BY container_id, side ORDER BY event_timestamp, seq) AS run
    FROM sides
    WINDOW series AS (PARTITION BY container_id ORDER BY event_timestamp, seq)
)
SELECT first(seq ORDER BY event_timestamp, seq) AS first_seq, container_id, side,
       min(event_timestamp) AS started_at, last(next_at ORDER BY event_timestamp, seq) AS ended_at,
       count(*) AS readings,
       if(side = 'warm', max(temperature), min(temperature)) AS peak_temperature
FROM runs
WHERE side IS NOT NULL
GROUP BY container_id, side, run
