-- uses: container_fixes
SELECT b.container_id, last(b.zone ORDER BY b.fix_no) AS zone,
       max(b.event_timestamp) FILTER (2 * 6371000 * asin(sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) > 200) AS last_movement,
       coalesce(last_movement, min(b.event_timestamp)) AS idle_since,
       max(b.event_timestamp) AS last_fix_at,
       (epoch_us(last_fix_at) - epoch_us(idle_since)) / 3.6e9 AS idle_hours
FROM container_fixes AS b
LEFT JOIN container_fixes AS a ON a.container_id = b.container_id AND a.fix_no + 1 = b.fix_no
WHERE b.event_timestamp <= TIMESTAMPTZ '2026-06-01 06:00:00Z'
GROUP BY b.container_id
HAVING idle_hours >= 4
