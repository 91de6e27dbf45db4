SELECT route_id, origin_depot_id, dest_depot_id,
    count(*) AS leg_count,
    sum(planned_distance_km)::BIGINT AS total_km,
    sum(if(is_deadhead, planned_distance_km, 0))::BIGINT AS empty_km,
    empty_km / nullif(total_km, 0) AS deadhead_ratio,
    count(delivered_on_time) FILTER (NOT is_deadhead) AS settled_count,
    count(*) FILTER (delivered_on_time AND NOT is_deadhead) AS on_time_count,
    on_time_count / nullif(settled_count, 0) AS otif_ratio,
    sum(cargo_weight_kg) FILTER (NOT is_deadhead)
        / nullif(sum(coalesce(payload_capacity_kg, 26000)) FILTER (NOT is_deadhead), 0) AS fill_rate,
    sum(if(is_deadhead, 0, cargo_weight_kg / 1000 * planned_distance_km)) AS tonne_km
FROM legs LEFT JOIN vehicles USING (vehicle_id)
GROUP BY 1, 2, 3
