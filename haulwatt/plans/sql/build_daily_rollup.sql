-- uses: messages
WITH marked AS (
    SELECT *, charge_session_id IS NOT NULL AND charge_session_id IS DISTINCT FROM
        lag(charge_session_id) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id) AS plugs_in
    FROM messages
    WHERE cumulative_distance_km IS NOT NULL
), derived AS (
    SELECT vehicle_id, ts::DATE AS report_date, soc_pct, state_of_health_pct, cumulative_energy_kwh,
        cumulative_distance_km, min(ts::DATE) OVER series AS first_day,
        count(*) FILTER (plugs_in) OVER series AS started,
        count(*) FILTER (plugs_in AND charge_power_kw >= 100) OVER series AS started_fast
    FROM marked
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY ts, event_id)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts::DATE ORDER BY ts DESC, event_id DESC) = 1
), merged AS (
    SELECT DISTINCT * EXCLUDE (ingested_by), 'stored' AS loaded_from
    FROM vehicle_days ANTI JOIN derived USING (vehicle_id, report_date)
    UNION ALL
    SELECT derived.* EXCLUDE (first_day, started, started_fast),
        started + coalesce(charge_sessions_total, 0), started_fast + coalesce(fast_charge_sessions_total, 0), 'pings'
    FROM derived
    ASOF LEFT JOIN vehicle_days AS opening ON opening.vehicle_id = derived.vehicle_id
        AND first_day > opening.report_date
)
SELECT vehicle_id, report_date, end_of_day_soc_pct, state_of_health_pct, cumulative_energy_kwh, cumulative_distance_km,
    cumulative_energy_kwh / nullif(battery_capacity_kwh, 0) AS full_cycle_equivalents,
    charge_sessions_total, fast_charge_sessions_total, loaded_from
FROM merged LEFT JOIN vehicles USING (vehicle_id)
