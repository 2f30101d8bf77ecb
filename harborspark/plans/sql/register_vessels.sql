-- uses: valid_vessel_lines
SELECT * FROM vessels
UNION ALL BY NAME
SELECT * EXCLUDE (line_no, is_first) REPLACE (coalesce(status, 'DOCKED') AS status),
       TIMESTAMPTZ '2026-05-31 22:00:00Z' AS created_at, created_at AS updated_at
FROM valid_vessel_lines
WHERE is_first AND vessel_id NOT IN (SELECT vessel_id FROM vessels)
