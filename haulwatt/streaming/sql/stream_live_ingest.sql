-- uses: parsed_pings
SELECT event_id, vehicle_id, parsed_pings.oem, ts, soc_pct, speed_kmh, cumulative_energy_kwh, cumulative_distance_km,
    CASE WHEN is_charging THEN 'charging' WHEN route_id IS NOT NULL THEN 'en_route'
         WHEN trigger_type IS NULL THEN 'unknown' ELSE 'idle' END AS operating_state,
    home_depot_id, battery_capacity_kwh
FROM parsed_pings LEFT JOIN vehicles USING (vehicle_id)
WHERE feed = 'hub' AND ts BETWEEN enqueued_at - INTERVAL 1 HOUR AND enqueued_at + INTERVAL 5 MINUTE
    AND (soc_pct IN (0, 100) OR cargo_weight_kg IS NULL OR (latitude = 0 AND longitude = 0)) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY place) = 1
