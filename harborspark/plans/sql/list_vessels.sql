SELECT * EXCLUDE (imo_number, created_at, updated_at),
       (row_number() OVER (ORDER BY arrival_time NULLS LAST, vessel_id))::INT AS list_rank
FROM vessels
WHERE status = 'LOADING'
