SELECT DISTINCT vehicle_id, code, ts
FROM (SELECT vehicle_id, ts, unnest(alerts) AS code FROM telemetry)
WHERE code IN ('brake_fault', 'tyre_pressure_low', 'coolant_temp_high', 'charging_system_fault', 'lamp_failure',
               'low_state_of_charge')
