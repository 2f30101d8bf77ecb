WITH gaps AS (
    SELECT *, detected_at > lag(detected_at) OVER (
        PARTITION BY sensor_id, anomaly_type ORDER BY detected_at) + INTERVAL 5 MINUTE AS after_gap
    FROM anomalies
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY sensor_id, anomaly_type ORDER BY detected_at) AS incident
    FROM gaps
)
SELECT sensor_id, anomaly_type, min(detected_at) AS started_at, max(detected_at) AS ended_at,
       count(*) AS anomaly_count, count(*) FILTER (NOT is_resolved) AS open_anomalies,
       count(DISTINCT nullif(container_id, '')) AS container_count,
       min(detected_value) AS min_value, max(detected_value) AS max_value
FROM numbered
GROUP BY sensor_id, anomaly_type, incident
