SELECT sensor_id, sensor_type, zone, is_active, last_seen,
       (row_number() OVER (ORDER BY sensor_id))::INT AS list_rank
FROM sensors
WHERE is_active
QUALIFY list_rank <= 100
