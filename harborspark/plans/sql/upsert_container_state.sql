-- uses: event_store_load, container_displacement
WITH heard AS (
    SELECT *, first_value(processed_at) OVER so_far AS first_at,
           last_value(vessel_id IGNORE NULLS) OVER so_far AS last_vessel,
           bool_or(is_anomaly) OVER so_far AS had_anomaly
    FROM event_store_load JOIN container_displacement USING (seq, container_id)
    WINDOW so_far AS (PARTITION BY container_id ORDER BY seq)
    QUALIFY seq = max(seq) OVER (PARTITION BY container_id)
)
SELECT container_id, owner, if(created_at IS NULL, '20ft', container_type) AS container_type,
       coalesce(last_vessel, containers.vessel_id) AS vessel_id, zone AS current_zone,
       latitude AS current_lat, longitude AS current_lon, heard.prev_lat, heard.prev_lon,
       coalesce(heard.equipment_status, 'ACTIVE') AS equipment_status, heard.temperature_celsius,
       event_timestamp AS last_seen, had_anomaly OR coalesce(is_flagged, false) AS is_flagged,
       coalesce(created_at, first_at) AS created_at, processed_at AS updated_at
FROM heard LEFT JOIN containers USING (container_id)
UNION ALL
SELECT * EXCLUDE (max_weight_kg, metadata) FROM containers ANTI JOIN heard USING (container_id)
