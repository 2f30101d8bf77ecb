SELECT * EXCLUDE (imo_number, created_at, updated_at),
       (SELECT count(*) FROM containers WHERE vessel_id = vessels.vessel_id) AS container_count,
       (SELECT count(*) FROM containers WHERE vessel_id = vessels.vessel_id AND is_flagged)
           AS flagged_containers
FROM vessels
