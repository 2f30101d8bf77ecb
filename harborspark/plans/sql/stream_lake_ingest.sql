-- uses: screened_messages
SELECT seq, ingest_date,
       CASE WHEN verdict = 'accepted' THEN 'accepted'
            WHEN validity = 'valid' THEN 'silver'
            WHEN validity = 'not_json' THEN 'none'
            ELSE 'bronze' END AS tier,
       nullif(verdict, 'accepted') AS reject_reason
FROM screened_messages
