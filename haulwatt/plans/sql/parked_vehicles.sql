-- uses: last_messages, message_depots
SELECT vehicle_id, depot_id, soc_pct, battery_capacity_kwh * state_of_health_pct / 100 * soc_pct / 100 AS usable_kwh
FROM vehicles JOIN last_messages USING (vehicle_id) JOIN message_depots USING (event_id)
WHERE route_id IS NULL
