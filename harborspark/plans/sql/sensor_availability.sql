-- Times are microseconds into the period. Two made-up readings mark its ends and cover none of it.
WITH beats AS (
    SELECT sensor_id,
           epoch_us(event_timestamp) - epoch_us(TIMESTAMPTZ '2026-05-31 22:00:00Z') AS beat
    FROM sensor_readings
    WHERE beat BETWEEN -300000000 AND 28800000000
    UNION ALL
    SELECT sensor_id, unnest([-300000000, 28800000000])
    FROM (SELECT sensor_id FROM sensors UNION SELECT sensor_id FROM sensor_readings)
), gaps AS (
    SELECT sensor_id,
           greatest(0, beat - lag(beat) OVER (PARTITION BY sensor_id ORDER BY beat) - 300000000)
               AS gap
    FROM beats
)
SELECT sensor_id, (28800000000 - sum(gap)) / 1e6 AS covered_seconds,
       covered_seconds / 28800 AS availability, count(*) FILTER (gap > 0) AS outages,
       max(gap) / 1e6 AS longest_outage_seconds
FROM gaps
GROUP BY sensor_id
