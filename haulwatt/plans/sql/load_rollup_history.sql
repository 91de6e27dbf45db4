-- uses: raw_records
WITH loaded AS (
    SELECT fields['vehicle_id'] AS vehicle_id, dated AS report_date,
        try_cast(fields['end_of_day_soc_pct'] AS DOUBLE) AS end_of_day_soc_pct,
        try_cast(fields['state_of_health_pct'] AS DOUBLE) AS state_of_health_pct,
        try_cast(fields['cumulative_energy_kwh'] AS DOUBLE) AS cumulative_energy_kwh,
        try_cast(fields['cumulative_distance_km'] AS DOUBLE) AS cumulative_distance_km,
        try_cast(fields['charge_sessions_total'] AS BIGINT) AS charge_sessions_total,
        try_cast(fields['fast_charge_sessions_total'] AS BIGINT) AS fast_charge_sessions_total
    FROM raw_records
    WHERE feed = 'daily_rollup.ndjson' AND vehicle_id <> '' AND dated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, dated ORDER BY place DESC) = 1
), history AS (SELECT DISTINCT * EXCLUDE (ingested_by) FROM vehicle_days)
SELECT *, 'inserted' AS outcome FROM loaded ANTI JOIN history USING (vehicle_id, report_date)
UNION ALL
SELECT *, 'replaced' FROM loaded SEMI JOIN history USING (vehicle_id, report_date)
UNION ALL
SELECT *, 'kept' FROM history ANTI JOIN loaded USING (vehicle_id, report_date)
