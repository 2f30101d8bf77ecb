-- uses: container_summary
SELECT total_containers,
       (SELECT count(*) FILTER (NOT is_resolved) FROM anomalies) AS open_anomalies,
       (SELECT count(*) FILTER (is_active) FROM sensors) AS active_sensors,
       (SELECT count(*) FROM vessels) AS vessels_docked,
       flagged_containers
FROM container_summary
