-- Every message with its typed fields and the verdict of the message schema.
-- uses: json_messages, message_entries
WITH typed AS (
    SELECT *,
           CASE WHEN kind = 'boolean' THEN (content = 'true')::INT
                WHEN regexp_full_match(content, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(content AS DOUBLE) END AS amount,
           CASE WHEN wanted <> 'time' THEN NULL
                WHEN kind = 'number' THEN try(floor(content::DECIMAL(28, 12)
                    * if(abs(content::DOUBLE) > 2e10, 1000, 1000000))::BIGINT)
                WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                THEN epoch_us(try_cast(content AS TIMESTAMP))
                WHEN regexp_full_match(
                    content, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(try_cast(content AS TIMESTAMPTZ)) END AS micros
    FROM message_entries
    WHERE wanted IS NOT NULL AND kind <> 'null'
), gathered AS (
    SELECT seq, map_from_entries(list((field_name, content))) AS texts,
           map_from_entries(list((field_name, amount))) AS amounts, max(micros) AS micros,
           count_if(field_name IN ('event_id', 'sensor_id', 'timestamp')) AS required,
           bool_and(CASE wanted WHEN 'text' THEN kind = 'string'
                                WHEN 'time' THEN micros IS NOT NULL
                                ELSE coalesce(isfinite(amount), false) END) AS well_typed
    FROM typed
    GROUP BY seq
)
SELECT raw_messages.*, (received_at AT TIME ZONE 'UTC')::DATE AS ingest_date,
       texts['event_id'] AS event_id, texts['sensor_id'] AS sensor_id,
       make_timestamptz(micros) AS event_timestamp, texts['zone'] AS zone,
       texts['container_id'] AS container_id, texts['vessel_id'] AS vessel_id,
       texts['equipment_status'] AS equipment_status,
       amounts['latitude'] AS latitude, amounts['longitude'] AS longitude,
       amounts['speed_kmh'] AS speed_kmh, amounts['heading_degrees'] AS heading_degrees,
       amounts['temperature'] AS temperature, amounts['humidity'] AS humidity,
       amounts['load_percentage'] AS load_percentage,
       amounts['operating_hours'] AS operating_hours, amounts['battery_level'] AS battery_level,
       amounts['signal_strength'] AS signal_strength,
       CASE WHEN seq NOT IN (SELECT seq FROM json_messages) THEN 'not_json'
            WHEN NOT regexp_matches(payload, '^\s*\{') THEN 'not_object'
            WHEN coalesce(required, 0) < 3 THEN 'missing_field'
            WHEN NOT well_typed THEN 'wrong_type'
            ELSE 'valid' END AS validity
FROM raw_messages LEFT JOIN gathered USING (seq)
