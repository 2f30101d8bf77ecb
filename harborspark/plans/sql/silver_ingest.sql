-- uses: parsed_messages
SELECT * EXCLUDE (msg_key, payload, received_at, validity)
FROM parsed_messages
WHERE validity = 'valid'
