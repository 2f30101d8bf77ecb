-- uses: zone_live_stats, all_anomalies, upsert_container_state
WITH numbers (section, item, metric, amount) AS (
    SELECT 'zone_statistics', zone,
           unnest(['active_sensors', 'total_events_1h', 'avg_temperature', 'max_temperature',
                   'avg_battery']),
           unnest([active_sensors, total_events_1h, avg_temperature, max_temperature,
                   avg_battery_level])
    FROM zone_live_stats
    UNION ALL
    SELECT 'anomalies_summary', severity, unnest(['count', 'resolved']),
           unnest([count(*), count(*) FILTER (is_resolved)])
    FROM all_anomalies GROUP BY severity
    UNION ALL
    SELECT 'containers_summary', NULL, unnest(['total_containers', 'flagged_containers']),
           unnest([count(*), count(*) FILTER (is_flagged)])
    FROM upsert_container_state
)
SELECT *, TIMESTAMPTZ '2026-06-01 06:00:00Z' AS snapshot_at FROM numbers
