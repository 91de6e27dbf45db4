-- uses: messages
SELECT as_of, vehicle_id, event_id, ts, date_diff('second', ts, as_of) AS age_seconds, operating_state, latitude,
    longitude, soc_pct, state_of_health_pct, cumulative_energy_kwh, cumulative_distance_km, route_id
FROM messages JOIN (SELECT unnest([max(ts), max(ts) - INTERVAL 24 HOUR]) AS as_of FROM telemetry) ON ts <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, vehicle_id ORDER BY ts DESC, event_id DESC) = 1
