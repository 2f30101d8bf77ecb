SELECT container_id, vessel_id, current_zone, current_lat, current_lon, equipment_status,
       temperature_celsius, is_flagged, last_seen,
       (row_number() OVER (ORDER BY last_seen DESC NULLS FIRST, container_id))::INT AS list_rank
FROM containers
WHERE is_flagged
QUALIFY list_rank <= 50
