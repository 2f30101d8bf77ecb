SELECT anomaly_type, severity, zone, count(*) AS total_count,
       count_if(NOT is_resolved)::BIGINT AS open_count, max(detected_at) AS latest_occurrence
FROM anomalies
WHERE detected_at >= TIMESTAMPTZ '2026-05-30 22:00:00Z'
GROUP BY ALL
