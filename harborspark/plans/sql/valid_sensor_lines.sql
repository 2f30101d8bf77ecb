-- The valid registry lines of sensors, and whether each is the first for its id.
SELECT *, line_no = min(line_no) OVER (PARTITION BY sensor_id) AS is_first
FROM sensor_registrations
WHERE length(sensor_id) <= 50 AND coalesce(length(firmware_version), 0) <= 20
  AND greatest(0, length(location_name), length(manufacturer), length(model)) <= 100
  AND coalesce(sensor_type, 'GPS')
      IN ('GPS', 'TEMPERATURE', 'MOVEMENT', 'EQUIPMENT_STATUS', 'COMBINED')
  AND coalesce(zone, 'QUAY_A')
      IN ('QUAY_A', 'QUAY_B', 'QUAY_C', 'YARD_NORTH', 'YARD_SOUTH', 'GATE_ENTRY', 'GATE_EXIT',
          'WAREHOUSE_1', 'WAREHOUSE_2', 'MAINTENANCE_AREA')
