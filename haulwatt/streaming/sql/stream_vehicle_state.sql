-- uses: counter_regressions, low_charge_latch, distance_milestones
SELECT vehicle_id, count(*) AS message_count, max(ts) AS last_ts,
    sum(if(is_valid, km, 0)) AS distance_km, sum(if(is_valid, kwh, 0)) AS energy_kwh,
    (SELECT count(*) FROM counter_regressions AS found WHERE found.vehicle_id = intervals.vehicle_id)
        AS regression_count,
    (SELECT count(*) % 2 = 1 FROM low_charge_latch AS found WHERE found.vehicle_id = intervals.vehicle_id)
        AS low_charge_on,
    (SELECT count(*) FROM distance_milestones AS found WHERE found.vehicle_id = intervals.vehicle_id) AS milestone_count
FROM intervals
GROUP BY vehicle_id
