-- uses: leg_pairs
SELECT dispatch_id, vehicle_id, dispatched_at, previous_dispatch_id,
    previous_arrival_at IS NULL AS previous_left_open,
    coalesce(previous_arrival_at > dispatched_at, false) AS overlaps_previous,
    previous_depot_id <> origin_depot_id AS starts_elsewhere
FROM leg_pairs
WHERE previous_left_open OR overlaps_previous OR starts_elsewhere
