SELECT container_id, vessel_id, current_zone AS zone, current_lat AS latitude,
       current_lon AS longitude, equipment_status, temperature_celsius, is_flagged, last_seen
FROM containers
WHERE last_seen >= TIMESTAMPTZ '2026-05-31 21:45:00Z'
