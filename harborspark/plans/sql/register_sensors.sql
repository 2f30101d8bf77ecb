-- uses: valid_sensor_lines
SELECT * EXCLUDE (metadata) FROM sensors
UNION ALL BY NAME
SELECT * EXCLUDE (line_no, is_first)
         REPLACE (coalesce(sensor_type, 'COMBINED') AS sensor_type,
                  coalesce(is_active, true) AS is_active),
       TIMESTAMPTZ '2026-05-31 22:00:00Z' AS created_at, created_at AS updated_at
FROM valid_sensor_lines
WHERE is_first AND sensor_id NOT IN (SELECT sensor_id FROM sensors)
