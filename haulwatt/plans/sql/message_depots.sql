-- uses: messages
-- The nearest depot of each message that has one within 1 km.
SELECT event_id, depot_id, region AS price_zone,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(d.latitude - m.latitude) / 2), 2)
        + cos(radians(m.latitude)) * cos(radians(d.latitude))
        * pow(sin(radians(d.longitude - m.longitude) / 2), 2)))) AS depot_km
FROM messages AS m, depots AS d
WHERE depot_km <= 1
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY depot_km, depot_id) = 1
