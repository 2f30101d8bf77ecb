SELECT seq, container_id, event_timestamp, temperature, count(*) OVER recent AS baseline_readings,
       avg(temperature) OVER recent AS baseline_mean,
       1 + 4 * stddev_samp(temperature) OVER recent AS allowed_deviation
FROM sensor_readings
WHERE container_id <> '' AND temperature IS NOT NULL
WINDOW recent AS (PARTITION BY container_id ORDER BY epoch_us(event_timestamp)
                  RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_readings >= 5 AND abs(temperature - baseline_mean) > allowed_deviation
