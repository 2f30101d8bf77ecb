-- The three runs of the scheduled service, each with the time of the one before.
SELECT run_at, lag(run_at, 1, '-infinity') OVER (ORDER BY run_at) AS run_before
FROM generate_series(TIMESTAMPTZ '2026-05-31 23:30:00Z', TIMESTAMPTZ '2026-06-01 02:30:00Z',
                     INTERVAL 90 MINUTE) AS runs (run_at)
