-- The stored anomalies and, unresolved, those that the readings raise.
-- uses: detect_anomalies
SELECT * FROM anomalies UNION ALL BY NAME SELECT *, false AS is_resolved FROM detect_anomalies
