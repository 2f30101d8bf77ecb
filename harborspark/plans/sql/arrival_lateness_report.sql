SELECT sensor_id, count(*) AS readings, readings - count(DISTINCT event_id) AS repeated_ids,
       count(*) FILTER (delay > 300) AS late_readings,
       count(*) FILTER (delay < 0) AS future_readings,
       count(*) FILTER (event_timestamp < newest) AS out_of_order,
       list(delay ORDER BY delay)[(readings * 50 + 99) // 100] AS median_delay_seconds,
       list(delay ORDER BY delay)[(readings * 99 + 99) // 100] AS p99_delay_seconds,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6 AS delay,
             max(event_timestamp) OVER (PARTITION BY sensor_id ORDER BY seq) AS newest
      FROM sensor_readings)
GROUP BY sensor_id
