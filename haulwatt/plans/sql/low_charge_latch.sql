-- uses: messages
SELECT event_id, vehicle_id, ts, soc_pct, light_on
FROM (
    SELECT *, coalesce(last_value(CASE WHEN soc_pct < 15 THEN true WHEN soc_pct > 20 THEN false END IGNORE NULLS)
        OVER (PARTITION BY vehicle_id ORDER BY ts, event_id), false) AS light_on
    FROM messages
    WHERE is_driving
)
QUALIFY light_on <> lag(light_on, 1, false) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id)
