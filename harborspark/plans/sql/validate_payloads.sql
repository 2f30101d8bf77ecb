-- uses: parsed_messages
SELECT seq, validity AS verdict, if(validity = 'valid', sensor_id, NULL) AS sensor_id,
       if(validity = 'valid', event_timestamp, NULL) AS event_timestamp
FROM parsed_messages
