-- uses: upsert_sensor_state, offline_sweep
SELECT upsert_sensor_state.* REPLACE (is_active AND detected_at IS NULL AS is_active,
                                      coalesce(detected_at, updated_at) AS updated_at)
FROM upsert_sensor_state LEFT JOIN offline_sweep USING (sensor_id)
