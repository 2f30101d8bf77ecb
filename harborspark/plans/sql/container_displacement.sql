-- Going through text rounds a double by its shortest decimal form.
WITH steps AS (
    SELECT seq, container_id, latitude, longitude,
           if(row_number() OVER arrival = 1, current_lat,
              lag(latitude::VARCHAR::DECIMAL(10, 7)) OVER arrival) AS from_lat,
           if(row_number() OVER arrival = 1, current_lon,
              lag(longitude::VARCHAR::DECIMAL(10, 7)) OVER arrival) AS from_lon
    FROM sensor_readings LEFT JOIN containers USING (container_id)
    WHERE container_id <> ''
    WINDOW arrival AS (PARTITION BY container_id ORDER BY seq)
)
SELECT seq, container_id, from_lat AS prev_lat, from_lon AS prev_lon,
       CASE WHEN from_lat <> 0 AND from_lon <> 0 THEN 2 * 6371000 * asin(sqrt(
           pow(sin(radians(latitude - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(latitude))
             * pow(sin(radians(longitude - from_lon) / 2), 2))) END AS distance_m
FROM steps
