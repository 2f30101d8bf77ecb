SELECT id, (row_number() OVER (ORDER BY detected_at DESC, id))::INT AS list_rank, anomaly_type,
       severity, zone, sensor_id,
       CASE WHEN waited < 60 THEN floor(waited + 0.5)::BIGINT || 's ago'
            WHEN waited < 3600 THEN floor(waited / 60 + 0.5)::BIGINT || 'm ago'
            ELSE floor(waited / 3600 + 0.5)::BIGINT || 'h ago' END AS age
FROM (SELECT *, (epoch_us(TIMESTAMPTZ '2026-05-31 22:00:00Z') - epoch_us(detected_at)) / 1e6
                    AS waited
      FROM anomalies WHERE NOT is_resolved)
QUALIFY list_rank <= 20
