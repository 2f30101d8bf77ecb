SELECT severity, zone, count(*) AS anomaly_count,
       count(*) FILTER (NOT is_resolved) AS open_anomalies,
       min(detected_at) FILTER (NOT is_resolved) AS oldest_open_at, avg(waited) AS mean_minutes,
       list(waited ORDER BY waited NULLS LAST)[(count(waited) * 50 + 99) // 100] AS median_minutes,
       list(waited ORDER BY waited NULLS LAST)[(count(waited) * 90 + 99) // 100] AS p90_minutes
FROM (SELECT *, if(is_resolved, epoch_us(resolved_at) - epoch_us(detected_at), NULL) / 6e7 AS waited
      FROM anomalies)
GROUP BY severity, zone
