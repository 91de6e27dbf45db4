SELECT vehicle_id, ts::DATE AS report_date, min(ts) OVER vehicle_day AS first_ts, ts AS last_ts,
    soc_pct AS end_of_day_soc_pct, state_of_health_pct, cumulative_energy_kwh, cumulative_distance_km
FROM telemetry
WHERE cumulative_distance_km IS NOT NULL
WINDOW vehicle_day AS (PARTITION BY vehicle_id, ts::DATE)
QUALIFY row_number() OVER (vehicle_day ORDER BY ts DESC, event_id DESC) = 1
