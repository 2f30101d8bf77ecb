-- Each state that a sensor is in, and the first minutely sweep that finds it silent in that state.
WITH states AS (
    SELECT sensor_id, zone, last_seen, NULL AS since, NULL AS seq FROM sensors WHERE is_active
    UNION ALL
    SELECT sensor_id, zone, event_timestamp, received_at, seq FROM sensor_readings
), spells AS (
    SELECT *, lead(since) OVER (PARTITION BY sensor_id ORDER BY since NULLS FIRST, seq) AS ended
    FROM states
), sweeps AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2026-05-31 22:01:00Z',
                                  TIMESTAMPTZ '2026-06-01 06:00:00Z', INTERVAL 1 MINUTE)) AS sweep
)
SELECT spells.*, min(sweep) AS detected_at
FROM spells
LEFT JOIN sweeps ON sweep >= coalesce(since, '-infinity') AND sweep < coalesce(ended, 'infinity')
                AND epoch_us(sweep) - epoch_us(last_seen) > 300000000
GROUP BY ALL
