WITH zoned AS (
    SELECT container_id, event_timestamp, arg_max(zone, seq) AS seen_in
    FROM sensor_readings WHERE container_id <> '' AND zone IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT container_id,
           unnest(generate_series(TIMESTAMPTZ '2026-05-31 22:00:00Z',
                                  TIMESTAMPTZ '2026-06-01 06:00:00Z', INTERVAL 15 MINUTE))
               AS counted_at
    FROM (SELECT container_id FROM zoned UNION SELECT container_id FROM containers)
    WHERE container_id <> ''
)
SELECT counted_at, coalesce(seen_in, current_zone) AS zone, count(*) AS container_count,
       count(*) FILTER (container_type = 'reefer') AS reefers
FROM counts
ASOF LEFT JOIN zoned ON counts.container_id = zoned.container_id AND counted_at >= event_timestamp
LEFT JOIN containers ON counts.container_id = containers.container_id
WHERE zone IS NOT NULL
GROUP BY ALL
