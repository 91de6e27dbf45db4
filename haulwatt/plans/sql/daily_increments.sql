SELECT vehicle_id, report_date, days_covered,
    if(km < 0, NULL, km) AS distance_km, if(kwh < 0, NULL, kwh) AS energy_kwh,
    if(sessions < 0, NULL, sessions) AS charge_sessions, if(fast < 0, NULL, fast) AS fast_charge_sessions, soh_loss,
    coalesce(km < 0 OR kwh < 0 OR sessions < 0 OR fast < 0, false) AS counter_fell,
    coalesce(km = 0, false) AS is_rest_day
FROM (
    SELECT *, (report_date - lag(report_date) OVER days)::INT AS days_covered,
        cumulative_distance_km - lag(cumulative_distance_km) OVER days AS km,
        cumulative_energy_kwh - lag(cumulative_energy_kwh) OVER days AS kwh,
        charge_sessions_total - lag(charge_sessions_total) OVER days AS sessions,
        fast_charge_sessions_total - lag(fast_charge_sessions_total) OVER days AS fast,
        lag(state_of_health_pct) OVER days - state_of_health_pct AS soh_loss
    FROM (SELECT DISTINCT * FROM vehicle_days)
    WINDOW days AS (PARTITION BY vehicle_id ORDER BY report_date)
)
