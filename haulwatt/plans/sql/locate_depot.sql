-- uses: message_depots
SELECT event_id, vehicle_id, ts, depot_id, price_zone, round(depot_km * 1000)::BIGINT AS distance_m
FROM messages LEFT JOIN message_depots USING (event_id)
WHERE NOT is_driving
