-- Every leg but a vehicle's first, with the one before it.
SELECT *, lag(dispatch_id) OVER series AS previous_dispatch_id, lag(dest_depot_id) OVER series AS previous_depot_id,
    lag(actual_arrival_at) OVER series AS previous_arrival_at
FROM legs
WINDOW series AS (PARTITION BY vehicle_id ORDER BY dispatched_at, dispatch_id)
QUALIFY previous_dispatch_id IS NOT NULL
