-- uses: detect_anomalies
SELECT * FROM detect_anomalies
