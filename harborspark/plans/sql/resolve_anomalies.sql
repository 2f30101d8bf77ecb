-- uses: valid_requests
SELECT id, is_resolved OR requested_at IS NOT NULL AS is_resolved,
       coalesce(requested_at, resolved_at) AS resolved_at,
       coalesce(requested_by, resolved_by) AS resolved_by
FROM anomalies LEFT JOIN valid_requests USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, requested_by DESC) = 1
