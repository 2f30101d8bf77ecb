WITH entities AS (
    SELECT 'sensor' AS entity_kind, sensor_id AS entity_id, * FROM sensor_readings
    UNION ALL
    SELECT 'container', container_id, * FROM sensor_readings WHERE container_id <> ''
), kept AS (
    SELECT DISTINCT ON (entity_kind, entity_id) * FROM entities ORDER BY seq DESC
), newest AS (
    SELECT DISTINCT ON (entity_kind, entity_id) *
    FROM entities ORDER BY event_timestamp DESC, seq DESC
)
SELECT entity_kind, entity_id, kept.seq AS stored_seq, kept.event_timestamp AS stored_timestamp,
       newest.seq AS newest_seq, newest.event_timestamp AS newest_timestamp,
       (epoch_us(newest_timestamp) - epoch_us(stored_timestamp)) / 1e6 AS seconds_behind,
       kept.zone IS DISTINCT FROM newest.zone AS zone_differs
FROM kept JOIN newest USING (entity_kind, entity_id)
WHERE seconds_behind > 0
