-- uses: intervals
SELECT event_id, vehicle_id, ts AS start_ts, next_ts AS end_ts, seconds, km, kwh, next_soc_pct - soc_pct AS soc_change,
    operating_state, cargo_weight_kg, charge_power_kw, route_id, if(is_driving, driver_id, NULL) AS driver_id, is_valid
FROM intervals
WHERE next_ts IS NOT NULL
