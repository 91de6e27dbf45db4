-- uses: messages
SELECT event_id, vehicle_id, vehicle_type, oem, ts, trigger_type, latitude, longitude, soc_pct, cumulative_energy_kwh,
    cumulative_distance_km
FROM messages
WHERE vehicle_type = 'human_driven' AND ts > (SELECT max(ts) FROM telemetry) - INTERVAL 24 HOUR
