-- The messages that are strict JSON. DuckDB also accepts NaN, Infinity and trailing commas.
SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS ingest_date
FROM raw_messages
WHERE json_valid(payload)
  AND NOT regexp_matches(
      regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
