WITH RECURSIVE numbered AS (
    SELECT id, sensor_id, anomaly_type, created_at,
           row_number() OVER (PARTITION BY sensor_id, anomaly_type ORDER BY created_at, id) AS place
    FROM anomalies
), alerts AS (
    SELECT *, 0::BIGINT AS suppressed_before FROM numbered WHERE place = 1
    UNION ALL
    SELECT later.*, later.place - alerts.place - 1
    FROM alerts JOIN numbered AS later USING (sensor_id, anomaly_type)
    WHERE epoch_us(later.created_at) - epoch_us(alerts.created_at) >= 900000000
    QUALIFY later.place = min(later.place) OVER (PARTITION BY sensor_id, anomaly_type)
)
SELECT id AS anomaly_id, sensor_id, anomaly_type, created_at AS alerted_at, suppressed_before
FROM alerts
