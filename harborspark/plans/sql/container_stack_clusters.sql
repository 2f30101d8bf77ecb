-- uses: container_fixes
WITH RECURSIVE standing AS (
    FROM container_fixes QUALIFY fix_no = max(fix_no) OVER (PARTITION BY container_id)
), touching AS (
    SELECT a.container_id, b.container_id AS other
    FROM standing AS a
    JOIN standing AS b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE 2 * 6371000 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 15
), stacked (container_id, stack_id) USING KEY (container_id) AS (
    SELECT container_id, container_id FROM standing
    UNION
    SELECT other, min(stacked.stack_id)
    FROM stacked
    JOIN touching USING (container_id)
    JOIN recurring.stacked AS known ON known.container_id = other
    WHERE stacked.stack_id < known.stack_id
    GROUP BY other
)
SELECT container_id, stack_id, count(*) OVER (PARTITION BY stack_id) AS stack_size,
       count(hot.container_id) OVER (PARTITION BY stack_id) AS overheated_in_stack
FROM stacked
LEFT JOIN (SELECT DISTINCT container_id FROM sensor_readings WHERE temperature > 85) AS hot
    USING (container_id)
