-- uses: upsert_container_state
SELECT * FROM upsert_container_state
