-- uses: intervals
SELECT next_event_id AS event_id, vehicle_id, next_ts AS ts, intervals.event_id AS previous_event_id, seconds,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(next_latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(next_latitude))
        * pow(sin(radians(next_longitude - longitude) / 2), 2)))) AS jump_km,
    jump_km / hours AS implied_kmh,
    (latitude = 0 AND longitude = 0) OR (next_latitude = 0 AND next_longitude = 0) AS touches_zero
FROM intervals
WHERE seconds > 0 AND implied_kmh > 130
