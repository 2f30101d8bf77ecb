-- uses: json_messages
SELECT seq, ingest_date, received_at, payload FROM json_messages
