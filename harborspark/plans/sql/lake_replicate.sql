-- uses: parsed_messages
SELECT tier, ingest_date, count(*) AS messages, min(seq) AS min_seq, max(seq) AS max_seq,
       sum(strlen(payload))::BIGINT AS payload_bytes
FROM (SELECT 'bronze' AS tier, * FROM parsed_messages WHERE validity <> 'not_json'
      UNION ALL
      SELECT 'silver', * FROM parsed_messages WHERE validity = 'valid')
GROUP BY ALL
