-- uses: screened_messages
SELECT msg_key, ingest_date, count(*) AS messages,
       count(*) FILTER (validity = 'not_json') AS not_json,
       count(*) FILTER (validity NOT IN ('not_json', 'valid')) AS invalid,
       count(*) FILTER (validity = 'valid' AND verdict <> 'accepted') AS refused,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'accepted' AND seq > first_seq) AS resent,
       (messages - accepted) / messages AS reject_share
FROM (SELECT *, min(seq) OVER (PARTITION BY payload) AS first_seq FROM screened_messages)
GROUP BY msg_key, ingest_date
