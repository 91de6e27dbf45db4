-- uses: messages
SELECT event_id, vehicle_id, vehicle_type, ts, trigger_type, soc_pct, cumulative_distance_km,
    if(trigger_type = 'TIMER', count(*) OVER bucket, 1) AS stands_for
FROM messages
WINDOW bucket AS (
    PARTITION BY vehicle_id, vehicle_type, trigger_type, floor(epoch(ts) / if(vehicle_type = 'autonomous_pod', 5, 60))
)
QUALIFY trigger_type IS DISTINCT FROM 'TIMER' OR row_number() OVER (bucket ORDER BY ts, event_id) = 1
