-- uses: valid_requests
SELECT id, severity, detected_at + INTERVAL 24 HOUR AS deadline,
       min(requested_at) AS first_request_at,
       CASE WHEN first_request_at <= deadline THEN 'on_time'
            WHEN first_request_at > deadline THEN 'late'
            WHEN deadline < TIMESTAMPTZ '2026-06-01 06:00:00Z' THEN 'overdue'
            ELSE 'pending' END AS outcome
FROM anomalies LEFT JOIN valid_requests USING (id)
WHERE NOT is_resolved
GROUP BY id, severity, deadline
