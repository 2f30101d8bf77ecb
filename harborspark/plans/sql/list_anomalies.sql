SELECT id, sensor_id, container_id, anomaly_type, severity, description, detected_at, is_resolved,
       resolved_by, resolved_at,
       (row_number() OVER (ORDER BY detected_at DESC, id))::INT AS list_rank
FROM anomalies
WHERE severity = 'HIGH' AND is_resolved
QUALIFY list_rank <= 50
