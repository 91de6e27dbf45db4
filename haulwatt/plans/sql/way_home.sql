-- uses: last_days, route_edges
WITH RECURSIVE fleet AS (
    SELECT vehicle_id,
        coalesce((SELECT dest_depot_id FROM legs WHERE legs.vehicle_id = vehicles.vehicle_id
                  ORDER BY dispatched_at DESC, dispatch_id DESC LIMIT 1), home_depot_id) AS from_depot_id,
        home_depot_id,
        battery_capacity_kwh * coalesce(state_of_health_pct, initial_state_of_health_pct) / 100 * 0.9 / 1.400175
            AS range_km
    FROM vehicles LEFT JOIN last_days USING (vehicle_id)
), walks (vehicle_id, range_km, reached, km, hops) AS (
    -- The shortest walk of each number of routes. A shortest way never takes a route twice.
    SELECT vehicle_id, range_km, from_depot_id, 0::BIGINT, 0 FROM fleet
    UNION ALL
    SELECT vehicle_id, range_km, to_depot_id, min(km + distance_km), hops + 1
    FROM walks JOIN route_edges ON depot_id = reached AND distance_km > 0 AND distance_km <= range_km
    WHERE hops < (SELECT count(*) FROM routes)
    GROUP BY vehicle_id, range_km, to_depot_id, hops
)
SELECT fleet.*, km IS NOT NULL AS is_reachable, km AS home_km, hops AS leg_count
FROM fleet LEFT JOIN walks ON walks.vehicle_id = fleet.vehicle_id AND reached = home_depot_id
QUALIFY row_number() OVER (PARTITION BY fleet.vehicle_id ORDER BY km, hops) = 1
