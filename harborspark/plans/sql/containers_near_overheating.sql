-- uses: container_fixes
SELECT hot_container_id, near_container_id, count(DISTINCT seq) AS hot_readings,
       min(event_timestamp) AS first_hot_at, max(event_timestamp) AS last_hot_at,
       min(metres) AS min_distance_m
FROM (SELECT a.container_id AS hot_container_id, b.container_id AS near_container_id, a.seq,
             a.event_timestamp, 2 * 6371000 * asin(sqrt(
                 pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                 + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS metres
      FROM container_fixes AS a
      JOIN container_fixes AS b
          ON b.event_timestamp BETWEEN a.event_timestamp - INTERVAL 10 MINUTE
                                   AND a.event_timestamp + INTERVAL 10 MINUTE
      WHERE a.temperature > 85 AND a.container_id <> b.container_id)
WHERE metres <= 50
GROUP BY ALL
