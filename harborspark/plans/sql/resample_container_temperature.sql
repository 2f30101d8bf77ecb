WITH points AS (
    SELECT container_id, epoch_us(event_timestamp) AS micros, arg_max(temperature, seq) AS celsius
    FROM sensor_readings WHERE container_id <> '' AND temperature IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT DISTINCT container_id, (micros // 300000000 + unnest(range(-1, 8))) * 300000000 AS tick
    FROM points
)
SELECT grid.container_id, make_timestamptz(tick) AS grid_time,
       if(a.micros = tick, a.celsius,
          a.celsius + (b.celsius - a.celsius) * (tick - a.micros) / (b.micros - a.micros))
           AS temperature,
       a.micros = tick AS is_measured
FROM grid
ASOF JOIN points AS a ON grid.container_id = a.container_id AND tick >= a.micros
ASOF JOIN points AS b ON grid.container_id = b.container_id AND tick <= b.micros
WHERE b.micros - a.micros <= 1800000000
