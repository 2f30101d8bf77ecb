WITH spells AS (
    SELECT sensor_id, equipment_status AS status, status IN ('ERROR', 'OFFLINE') AS is_fault,
           lag(is_fault) OVER series AS was_fault,
           least(300, coalesce(epoch_us(lead(event_timestamp) OVER series)
                               - epoch_us(event_timestamp), 0) / 1e6) AS held
    FROM sensor_readings
    WHERE equipment_status IS NOT NULL
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_timestamp, seq)
)
SELECT sensor_id, sum(if(status = 'ACTIVE', held, 0)) AS active_seconds,
       sum(if(status = 'IDLE', held, 0)) AS idle_seconds,
       sum(if(status = 'MAINTENANCE', held, 0)) AS maintenance_seconds,
       sum(if(is_fault, held, 0)) AS fault_seconds,
       count(*) FILTER (is_fault AND NOT was_fault) AS failures,
       active_seconds / nullif(sum(held), 0) AS utilisation,
       active_seconds / nullif(failures, 0) AS mtbf_seconds
FROM spells
GROUP BY sensor_id
