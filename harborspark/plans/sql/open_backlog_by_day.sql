WITH lives AS (
    SELECT severity, (detected_at AT TIME ZONE 'UTC')::DATE AS opens,
           if(is_resolved, greatest(opens, (resolved_at AT TIME ZONE 'UTC')::DATE), NULL) AS closes
    FROM anomalies
), calendar AS (
    SELECT unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM lives
)
SELECT severity, report_date, count(*) FILTER (opens = report_date) AS opened,
       count(*) FILTER (closes = report_date) AS closed,
       count(*) FILTER (opens <= report_date AND (closes IS NULL OR closes > report_date))
           AS open_at_end
FROM (SELECT *, unnest((SELECT list(report_date) FROM calendar)) AS report_date FROM lives)
GROUP BY ALL
