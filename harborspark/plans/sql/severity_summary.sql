SELECT severity, count(*) AS count, count(*) FILTER (is_resolved) AS resolved
FROM anomalies
GROUP BY severity
