-- uses: container_fixes
WITH RECURSIVE route AS (
    SELECT seq, container_id, 1 AS point_no, event_timestamp, NULL::DOUBLE AS leg_m,
           0::DOUBLE AS travelled_m, fix_no, latitude, longitude
    FROM container_fixes WHERE fix_no = 1
    UNION ALL
    SELECT b.seq, container_id, point_no + 1, b.event_timestamp,
           2 * 6371000 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS metres,
           travelled_m + metres, b.fix_no, b.latitude, b.longitude
    FROM route AS a JOIN container_fixes AS b USING (container_id)
    WHERE b.fix_no > a.fix_no AND metres > 25
    QUALIFY b.fix_no = min(b.fix_no) OVER (PARTITION BY container_id)
)
SELECT * EXCLUDE (fix_no, latitude, longitude) FROM route
