SELECT route_id, 'forward' AS direction, origin AS depot_id, dest AS to_depot_id, distance_km FROM routes
UNION ALL
SELECT route_id, 'reverse', dest, origin, distance_km FROM routes WHERE origin <> dest
