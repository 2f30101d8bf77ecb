-- uses: screened_messages, register_vessels
SELECT seq, vessel_id, container_id, event_timestamp,
       if(vessel_name IS NULL, 'still_unknown', 'recovered') AS outcome, vessel_name
FROM screened_messages LEFT JOIN register_vessels USING (vessel_id)
WHERE verdict = 'unknown_vessel'
