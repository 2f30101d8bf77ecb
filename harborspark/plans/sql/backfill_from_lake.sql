-- uses: accepted_messages AS sensor_readings, detect_anomalies
SELECT detect_anomalies.*, ingest_date FROM detect_anomalies JOIN sensor_readings USING (seq)
