-- Every message with its final verdict.
-- uses: parsed_messages
SELECT *,
       CASE WHEN validity <> 'valid' THEN validity
            WHEN NOT regexp_full_match(replace(event_id, '-', ''), '[0-9a-fA-F]{32}')
            THEN 'bad_event_id'
            WHEN length(sensor_id) > 50 OR length(container_id) > 20 OR length(vessel_id) > 20
            THEN 'too_long'
            WHEN zone NOT IN ('QUAY_A', 'QUAY_B', 'QUAY_C', 'YARD_NORTH', 'YARD_SOUTH',
                              'GATE_ENTRY', 'GATE_EXIT', 'WAREHOUSE_1', 'WAREHOUSE_2',
                              'MAINTENANCE_AREA') THEN 'bad_zone'
            WHEN equipment_status NOT IN ('ACTIVE', 'IDLE', 'MAINTENANCE', 'OFFLINE', 'ERROR')
            THEN 'bad_status'
            WHEN greatest(abs(temperature), abs(humidity), abs(battery_level),
                          abs(load_percentage)) >= 999.995
              OR abs(heading_degrees) >= 9999.995
              OR greatest(abs(speed_kmh), abs(signal_strength)) >= 99999.995
              OR greatest(abs(latitude), abs(longitude)) >= 999.99999995 THEN 'overflow'
            WHEN container_id <> '' AND vessel_id IS NOT NULL
             AND vessel_id NOT IN (SELECT vessel_id FROM vessels) THEN 'unknown_vessel'
            ELSE 'accepted' END AS verdict
FROM parsed_messages
