-- Each node takes the lowest sensor id that reaches it, until none changes.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(['s' || sensor_id, 'c' || container_id]) AS node,
                    unnest(['c' || container_id, 's' || sensor_id]) AS other
    FROM sensor_readings WHERE container_id <> ''
), reached (node, lowest) USING KEY (node) AS (
    SELECT DISTINCT 's' || sensor_id, sensor_id FROM sensor_readings
    UNION
    SELECT other, min(reached.lowest)
    FROM reached JOIN links USING (node) LEFT JOIN recurring.reached AS known ON known.node = other
    WHERE known.lowest IS NULL OR reached.lowest < known.lowest
    GROUP BY other
)
SELECT if(node[1] = 's', 'sensor', 'container') AS node_kind, node[2:] AS node_id,
       lowest AS group_id,
       count(*) FILTER (node[1] = 's') OVER (PARTITION BY lowest) AS group_sensors,
       count(*) FILTER (node[1] = 'c') OVER (PARTITION BY lowest) AS group_containers
FROM reached
