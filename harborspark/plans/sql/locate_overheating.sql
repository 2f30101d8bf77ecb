-- uses: container_fixes
SELECT hot.seq, hot.container_id, hot.event_timestamp, hot.temperature, fix.seq AS fix_seq,
       fix.latitude, fix.longitude,
       (epoch_us(hot.event_timestamp) - epoch_us(fix.event_timestamp)) / 1e6 AS fix_age_seconds
FROM sensor_readings AS hot
LEFT JOIN container_fixes AS fix
    ON fix.container_id = hot.container_id AND fix.event_timestamp <= hot.event_timestamp
WHERE hot.temperature > 85 AND hot.container_id <> ''
QUALIFY row_number() OVER (PARTITION BY hot.seq ORDER BY fix.fix_no DESC) = 1
