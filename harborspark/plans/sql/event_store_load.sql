-- uses: assessed_readings
SELECT seq, strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS event_month, event_id,
       sensor_id, container_id, vessel_id, zone, equipment_status,
       temperature::VARCHAR::DECIMAL(5, 2) AS temperature_celsius,
       humidity::VARCHAR::DECIMAL(5, 2) AS humidity,
       latitude::VARCHAR::DECIMAL(10, 7) AS latitude,
       longitude::VARCHAR::DECIMAL(10, 7) AS longitude,
       speed_kmh::VARCHAR::DECIMAL(7, 2) AS speed_kmh,
       heading_degrees::VARCHAR::DECIMAL(6, 2) AS heading_degrees,
       battery_level::VARCHAR::DECIMAL(5, 2) AS battery_level,
       signal_strength::VARCHAR::DECIMAL(7, 2) AS signal_strength,
       load_percentage::VARCHAR::DECIMAL(5, 2) AS load_percentage,
       event_timestamp, received_at AS processed_at, is_anomaly
FROM assessed_readings
