-- uses: assessed_readings
SELECT vessel_id, vessel_name, count(seq) FILTER (in_call) AS readings,
       count(DISTINCT cargo) FILTER (in_call) AS container_count,
       count(seq) FILTER (in_call AND is_anomaly) AS anomalous_readings,
       count(DISTINCT cargo) FILTER (in_call AND is_anomaly) AS affected_containers,
       max(temperature) FILTER (in_call) AS max_temperature,
       count(seq) FILTER (NOT in_call) AS readings_outside
FROM (SELECT *, nullif(container_id, '') AS cargo,
             event_timestamp >= coalesce(arrival_time, '-infinity')
                 AND event_timestamp < coalesce(departure_time, 'infinity') AS in_call
      FROM vessels LEFT JOIN assessed_readings USING (vessel_id))
GROUP BY ALL
