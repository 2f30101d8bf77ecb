WITH numbered AS (
    SELECT *, count(*) FILTER (zone IS DISTINCT FROM zone_before) OVER (
        PARTITION BY container_id ORDER BY event_timestamp, seq) AS visit
    FROM (SELECT *, lag(zone) OVER (PARTITION BY container_id ORDER BY event_timestamp, seq)
                        AS zone_before
          FROM sensor_readings WHERE container_id <> '' AND zone IS NOT NULL)
)
SELECT container_id, visit::INT AS visit_no, zone, min(event_timestamp) AS entered_at,
       max(event_timestamp) AS last_seen_at,
       lead(entered_at) OVER (PARTITION BY container_id ORDER BY visit) AS left_at,
       (epoch_us(coalesce(left_at, last_seen_at)) - epoch_us(entered_at)) / 1e6 AS dwell_seconds,
       count(*) AS readings
FROM numbered
GROUP BY container_id, visit, zone
