-- The valid registry lines of vessels, and whether each is the first for its id.
SELECT *, line_no = min(line_no) OVER (PARTITION BY vessel_id) AS is_first
FROM vessel_registrations
WHERE length(vessel_id) <= 20 AND length(vessel_name) <= 100
  AND coalesce(length(imo_number), 0) <= 20 AND coalesce(length(captain_name), 0) <= 100
  AND greatest(0, length(flag_country), length(vessel_type)) <= 50
  AND coalesce(status, 'DOCKED') IN ('DOCKED', 'LOADING', 'UNLOADING', 'DEPARTING', 'ANCHORED')
  AND coalesce(berth_location, 'QUAY_A')
      IN ('QUAY_A', 'QUAY_B', 'QUAY_C', 'YARD_NORTH', 'YARD_SOUTH', 'GATE_ENTRY', 'GATE_EXIT',
          'WAREHOUSE_1', 'WAREHOUSE_2', 'MAINTENANCE_AREA')
