SELECT floor(latitude::VARCHAR::DECIMAL(12, 6) * 1000)::INT AS cell_lat,
       floor(longitude::VARCHAR::DECIMAL(12, 6) * 1000)::INT AS cell_lon, count(*) AS readings,
       count(DISTINCT sensor_id) AS sensor_count, avg(signal_strength) AS avg_signal,
       min(signal_strength) AS min_signal, avg((signal_strength <= -80)::INT) AS poor_share
FROM sensor_readings
WHERE signal_strength IS NOT NULL AND latitude BETWEEN 33 AND 34.5 AND longitude BETWEEN -8.5 AND -7
GROUP BY ALL
