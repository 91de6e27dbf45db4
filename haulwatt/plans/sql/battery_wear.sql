-- uses: daily_increments, packs
SELECT vehicle_id, report_date,
    if(days_covered IS NULL, 0, coalesce(energy_kwh, 0) / battery_capacity_kwh * 20 / cycle_life
        * if(fast_charge_sessions > 0, 1.6, 1) + degradation_rate * days_covered) AS fade_pct,
    greatest(60, initial_state_of_health_pct - sum(fade_pct) OVER (PARTITION BY vehicle_id ORDER BY report_date))
        AS model_soh_pct,
    state_of_health_pct AS reported_soh_pct
FROM daily_increments
JOIN (SELECT DISTINCT * FROM vehicle_days) USING (vehicle_id, report_date)
JOIN packs USING (vehicle_id)
WHERE battery_capacity_kwh > 0
