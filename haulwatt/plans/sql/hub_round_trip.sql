-- uses: last_messages
SELECT vehicle_id AS message_key, event_id, ts, soc_pct, cumulative_distance_km, 1::BIGINT AS received_count
FROM last_messages
ORDER BY vehicle_id
LIMIT 5
