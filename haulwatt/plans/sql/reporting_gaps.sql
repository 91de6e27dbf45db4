-- uses: intervals
SELECT vehicle_id, ts AS gap_start, next_ts AS gap_end, seconds AS gap_seconds,
    CASE vehicle_type WHEN 'human_driven' THEN 60 WHEN 'autonomous_pod' THEN 5 END AS interval_seconds,
    route_id IS NULL AND NOT is_charging AS was_parked
FROM intervals
WHERE seconds > 2 * interval_seconds
