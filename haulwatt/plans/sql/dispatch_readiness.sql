-- uses: last_messages
SELECT vehicle_id, ts, soc_pct, battery_capacity_kwh * state_of_health_pct / 100 * soc_pct / 100 AS usable_kwh,
    usable_kwh / 1.400175 AS range_km,
    CASE WHEN ts IS NULL THEN 'no_data' WHEN is_charging THEN 'charging' WHEN route_id IS NOT NULL THEN 'en_route'
         WHEN soc_pct IS NULL THEN 'no_data' WHEN soc_pct < 22 THEN 'must_charge'
         WHEN hour(ts) BETWEEN 5 AND 20 THEN 'available' ELSE 'off_shift' END AS readiness
FROM vehicles LEFT JOIN last_messages USING (vehicle_id)
