-- uses: message_legs
SELECT event_id, dispatch_id, m.vehicle_id, ts,
    cumulative_distance_km - first(cumulative_distance_km) OVER (PARTITION BY dispatch_id ORDER BY ts, event_id)
        AS km_done,
    CASE WHEN planned_distance_km > 0 THEN least(1, greatest(0, km_done / planned_distance_km)) END AS progress,
    a.latitude + (b.latitude - a.latitude) * progress AS expected_latitude,
    a.longitude + (b.longitude - a.longitude) * progress AS expected_longitude,
    round(1000 * 2 * 6371 * asin(sqrt(pow(sin(radians(expected_latitude - m.latitude) / 2), 2)
        + cos(radians(m.latitude)) * cos(radians(expected_latitude))
        * pow(sin(radians(expected_longitude - m.longitude) / 2), 2))))::BIGINT AS off_line_m
FROM messages AS m
JOIN message_legs USING (event_id)
JOIN legs USING (dispatch_id)
LEFT JOIN depots AS a ON a.depot_id = origin_depot_id
LEFT JOIN depots AS b ON b.depot_id = dest_depot_id
WHERE is_driving AND cumulative_distance_km IS NOT NULL
