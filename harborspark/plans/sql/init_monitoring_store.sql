-- uses: valid_sensor_lines, valid_vessel_lines
SELECT registry, line_no, entity_id,
       CASE is_first WHEN true THEN 'inserted' WHEN false THEN 'duplicate' ELSE 'invalid' END
           AS outcome,
       if(is_first, kind, NULL) AS stored_kind
FROM (SELECT 'sensor' AS registry, line_no, given.sensor_id AS entity_id, is_first,
             coalesce(given.sensor_type, 'COMBINED') AS kind
      FROM sensor_registrations AS given LEFT JOIN valid_sensor_lines USING (line_no)
      UNION ALL
      SELECT 'vessel', line_no, given.vessel_id, is_first, coalesce(given.status, 'DOCKED')
      FROM vessel_registrations AS given LEFT JOIN valid_vessel_lines USING (line_no))
