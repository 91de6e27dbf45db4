SELECT route_id, distance_km,
    2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS straight_km,
    distance_km / nullif(straight_km, 0) AS detour_ratio,
    coalesce(distance_km < straight_km, false) AS too_short,
    (SELECT count(*) FROM legs WHERE legs.route_id = routes.route_id) AS leg_count
FROM routes LEFT JOIN depots AS a ON a.depot_id = origin LEFT JOIN depots AS b ON b.depot_id = dest
