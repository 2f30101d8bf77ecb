-- The resolve requests that name an operator and a stored anomaly.
SELECT lower(anomaly_id) AS id, resolved_by AS requested_by, requested_at
FROM resolution_requests
WHERE length(resolved_by) BETWEEN 1 AND 100 AND lower(anomaly_id) IN (SELECT id FROM anomalies)
