-- uses: message_entries
SELECT field_name, kind AS json_type, wanted IS NOT NULL AS is_known, count(*) AS messages,
       count(DISTINCT msg_key) AS senders, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM message_entries
GROUP BY ALL
