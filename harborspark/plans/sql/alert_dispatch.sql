SELECT id AS anomaly_id, sensor_id, anomaly_type,
       if(anomaly_type = 'INVALID_GPS', 'failed', 'sent') AS outcome, 1 AS attempts
FROM anomalies
