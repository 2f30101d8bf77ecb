-- uses: sensor_health
SELECT sensor_id,
       CASE WHEN avg_battery >= 35 THEN 'ok' WHEN avg_battery >= 15 THEN 'low'
            WHEN avg_battery < 15 THEN 'critical' ELSE 'unknown' END AS battery_band,
       CASE WHEN avg_signal <= -80 THEN 'poor' WHEN avg_signal <= -65 THEN 'fair'
            WHEN avg_signal > -65 THEN 'good' ELSE 'unknown' END AS signal_band,
       if(is_active AND coalesce(minutes_since_last, 0) <= 5, 'ONLINE', 'OFFLINE') AS status
FROM sensor_health
