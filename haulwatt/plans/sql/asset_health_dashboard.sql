-- uses: packs, last_days
SELECT vehicle_id, oem, report_date AS last_report_date, state_of_health_pct,
    cumulative_energy_kwh / nullif(battery_capacity_kwh, 0) AS cycle_count,
    cycle_count / nullif(cycle_life, 0) AS cycle_life_used,
    fast_charge_sessions_total / nullif(charge_sessions_total, 0) AS fast_session_share,
    state_of_health_pct <= 80 AS is_end_of_life,
    CASE WHEN age_seconds < 0 THEN 0 ELSE floor(age_seconds / 86400) END::INT AS days_in_service,
    CASE WHEN age_seconds IS NULL THEN NULL
         WHEN vehicle_type = 'autonomous_pod' THEN greatest(100 - 0.003 * days_in_service, 92)
         ELSE greatest(100 - 0.005 * days_in_service, 85) END::DOUBLE AS age_expected_soh_pct
FROM (
    SELECT *,
        (SELECT epoch(max(report_date)) FROM vehicle_days) - epoch(coalesce(purchase_date, deployment_date))
            AS age_seconds
    FROM packs
)
LEFT JOIN last_days USING (vehicle_id)
