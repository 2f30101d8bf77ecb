-- Each top-level key of the messages that are JSON objects, with its last value.
-- uses: json_messages
SELECT seq, msg_key, received_at, entry.key AS field_name, entry.value ->> '$' AS content,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS kind,
       CASE WHEN entry.key IN ('event_id', 'sensor_id', 'zone', 'container_id', 'vessel_id',
                               'equipment_status') THEN 'text'
            WHEN entry.key IN ('latitude', 'longitude', 'speed_kmh', 'heading_degrees',
                               'temperature', 'humidity', 'load_percentage', 'operating_hours',
                               'battery_level', 'signal_strength') THEN 'measure'
            WHEN entry.key = 'timestamp' THEN 'time' END AS wanted
FROM json_messages,
     json_each(CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                    THEN payload END) AS entry
QUALIFY row_number() OVER (PARTITION BY seq, entry.key ORDER BY entry.id DESC) = 1
