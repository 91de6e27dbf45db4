-- uses: parsed_pings
SELECT vehicle_id, ts, code,
    CASE WHEN code IN ('harsh_braking', 'harsh_acceleration', 'over_speed') THEN 'behaviour'
         WHEN code IN ('brake_fault', 'tyre_pressure_low', 'coolant_temp_high', 'charging_system_fault', 'lamp_failure')
             THEN 'fault'
         WHEN code = 'low_state_of_charge' THEN 'low_charge'
         WHEN code IN ('WARN_LOW_SOC', 'WARN_BATTERY_COLD') THEN 'legacy'
         ELSE 'other' END AS alert_class,
    max(severity) AS severity
FROM (
    SELECT vehicle_id, ts, unnest(alerts, recursive := true) FROM parsed_pings WHERE feed <> 'hub'
    UNION ALL
    SELECT vehicle_id, ts, unnest(alerts), NULL FROM telemetry
)
WHERE code IS NOT NULL
GROUP BY vehicle_id, ts, code
