-- uses: container_zone_visits
SELECT a.zone AS from_zone, b.zone AS to_zone, count(*) AS moves,
       count(DISTINCT a.container_id) AS container_count,
       moves / sum(moves) OVER (PARTITION BY a.zone) AS move_share
FROM container_zone_visits AS a
JOIN container_zone_visits AS b ON a.container_id = b.container_id AND a.visit_no + 1 = b.visit_no
GROUP BY a.zone, b.zone
