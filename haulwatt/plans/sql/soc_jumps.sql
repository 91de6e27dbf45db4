-- uses: intervals
SELECT next_event_id AS event_id, vehicle_id, next_ts AS ts, earlier_soc AS previous_soc_pct, next_soc_pct AS soc_pct,
    least(100, greatest(0, earlier_soc + 100 * (gain - kwh) / capacity)) AS expected_soc_pct
FROM (
    SELECT *, soc_pct AS earlier_soc, battery_capacity_kwh * state_of_health_pct / 100 AS capacity,
        if(is_charging, coalesce(0.94 * charge_power_kw * hours * taper, 0), 0) AS gain
    FROM intervals JOIN vehicles USING (vehicle_id)
)
WHERE is_valid AND capacity > 0 AND earlier_soc IS NOT NULL AND abs(next_soc_pct - expected_soc_pct) > 2
