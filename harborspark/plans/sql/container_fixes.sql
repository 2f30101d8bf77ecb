-- The readings that place a container inside the port, numbered in order of event time.
SELECT *, row_number() OVER (PARTITION BY container_id ORDER BY event_timestamp, seq) AS fix_no
FROM sensor_readings
WHERE container_id <> '' AND latitude BETWEEN 33 AND 34.5 AND longitude BETWEEN -8.5 AND -7
