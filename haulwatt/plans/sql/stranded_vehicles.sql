-- uses: parked_vehicles, route_edges
SELECT vehicle_id, depot_id, soc_pct, usable_kwh, min(distance_km) AS shortest_route_km, soc_pct < 90 AS needs_charge
FROM parked_vehicles JOIN route_edges USING (depot_id)
GROUP BY 1, 2, 3, 4
HAVING shortest_route_km::DOUBLE * 1.400175 > usable_kwh
