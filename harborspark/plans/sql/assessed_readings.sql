-- Every reading with whether it broke a rule.
-- uses: detect_anomalies
SELECT *, seq IN (SELECT seq FROM detect_anomalies) AS is_anomaly FROM sensor_readings
