-- The accepted messages, numbered in the order in which the scheduled runs consume them.
-- uses: accepted_messages, scheduled_runs
SELECT * REPLACE (row_number() OVER (ORDER BY run_at, seq) AS seq)
FROM accepted_messages JOIN scheduled_runs ON received_at > run_before AND received_at <= run_at
