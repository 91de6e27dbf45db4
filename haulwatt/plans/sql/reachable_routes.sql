-- uses: parked_vehicles, route_edges
SELECT vehicle_id, route_edges.*, distance_km::DOUBLE * 1.400175 AS needed_kwh, usable_kwh
FROM parked_vehicles JOIN route_edges USING (depot_id)
WHERE needed_kwh <= usable_kwh
