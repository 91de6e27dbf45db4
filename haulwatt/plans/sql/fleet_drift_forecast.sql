WITH RECURSIVE moves AS (
    SELECT vehicle_type, origin_depot_id AS depot_id, dest_depot_id,
        count(*) / sum(count(*)) OVER (PARTITION BY vehicle_type, origin_depot_id) AS share
    FROM legs
    GROUP BY 1, 2, 3
), spread (vehicle_type, depot_id, step, expected) AS (
    SELECT vehicle_type, dest_depot_id, 0, count(*)::DOUBLE
    FROM (
        FROM legs
        QUALIFY row_number() OVER (PARTITION BY vehicle_type, vehicle_id ORDER BY dispatched_at DESC,
        dispatch_id DESC) = 1
    )
    GROUP BY 1, 2
    UNION ALL
    SELECT vehicle_type, coalesce(dest_depot_id, depot_id), step + 1, sum(expected * coalesce(share, 1))
    FROM spread LEFT JOIN moves USING (vehicle_type, depot_id)
    WHERE step < 20
    GROUP BY 1, 2, 3
)
SELECT vehicle_type, depot_id,
    coalesce(sum(expected) FILTER (step = 0), 0)::BIGINT AS vehicles_now,
    coalesce(sum(expected) FILTER (step = 1), 0) AS after_1_leg,
    coalesce(sum(expected) FILTER (step = 5), 0) AS after_5_legs,
    coalesce(sum(expected) FILTER (step = 20), 0) AS after_20_legs
FROM (SELECT DISTINCT vehicle_type, unnest([origin_depot_id, dest_depot_id]) AS depot_id FROM legs)
LEFT JOIN spread USING (vehicle_type, depot_id)
GROUP BY 1, 2
