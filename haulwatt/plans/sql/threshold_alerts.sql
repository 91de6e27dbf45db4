-- uses: messages
SELECT event_id, code, severity, vehicle_id, ts, reading,
    coalesce(list_contains(alerts, code), false) AS already_reported
FROM (
    SELECT *, 'WARN_LOW_SOC' AS code, 'medium' AS severity, soc_pct AS reading FROM messages WHERE soc_pct < 20
    UNION ALL
    SELECT *, 'WARN_BATTERY_COLD', 'low', battery_temp_c FROM messages WHERE battery_temp_c < 5
)
