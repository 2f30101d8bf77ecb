-- The accepted messages, as readings.
-- uses: screened_messages
SELECT * REPLACE (try_cast(replace(event_id, '-', '') AS UUID)::VARCHAR AS event_id)
FROM screened_messages
WHERE verdict = 'accepted'
