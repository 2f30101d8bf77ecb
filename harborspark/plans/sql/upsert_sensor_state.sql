WITH heard AS (
    SELECT *, first_value(received_at) OVER (PARTITION BY sensor_id ORDER BY seq) AS first_at
    FROM sensor_readings
    QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id)
)
SELECT sensor_id,
       coalesce(sensor_type, CASE WHEN contains(sensor_id, 'GPS') THEN 'GPS'
                                  WHEN contains(sensor_id, 'TEMP') THEN 'TEMPERATURE'
                                  WHEN contains(sensor_id, 'MOV') THEN 'MOVEMENT'
                                  WHEN contains(sensor_id, 'EQP') THEN 'EQUIPMENT_STATUS'
                                  ELSE 'COMBINED' END) AS sensor_type,
       if(seq IS NULL, sensors.zone, heard.zone) AS zone, manufacturer, model,
       coalesce(event_timestamp, last_seen) AS last_seen, seq IS NOT NULL OR is_active AS is_active,
       coalesce(created_at, first_at) AS created_at, coalesce(received_at, updated_at) AS updated_at
FROM sensors FULL JOIN heard USING (sensor_id)
