SELECT *, count(*) AS copies,
       if(length(resolved_by) BETWEEN 1 AND 100, 'unknown_anomaly', 'bad_name') AS reason
FROM resolution_requests
WHERE coalesce(length(resolved_by), 0) NOT BETWEEN 1 AND 100
   OR lower(anomaly_id) NOT IN (SELECT id FROM anomalies)
GROUP BY ALL
