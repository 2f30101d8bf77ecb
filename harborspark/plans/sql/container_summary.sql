SELECT count(*) AS total_containers, count(*) FILTER (is_flagged) AS flagged_containers
FROM containers
