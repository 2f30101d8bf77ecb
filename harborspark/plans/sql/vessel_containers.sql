SELECT container_id, vessel_id, current_zone, current_lat, current_lon, equipment_status,
       temperature_celsius, is_flagged, last_seen, (row_number() OVER newest)::INT AS list_rank
FROM containers
WHERE vessel_id IS NOT NULL
WINDOW newest AS (PARTITION BY vessel_id ORDER BY last_seen DESC NULLS FIRST, container_id)
