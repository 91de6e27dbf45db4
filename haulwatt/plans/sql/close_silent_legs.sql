-- uses: last_changes
WITH silent AS (
    SELECT *, lead(dispatched_at) OVER (PARTITION BY vehicle_id ORDER BY dispatched_at, dispatch_id) AS next_at
    FROM last_changes
    QUALIFY actual_arrival_at IS NULL
), sightings AS (
    SELECT dispatch_id, min(ts) AS seen_at
    FROM silent JOIN depots AS d ON depot_id = dest_depot_id JOIN telemetry AS m USING (vehicle_id)
    WHERE trigger_type IS NOT NULL AND m.route_id IS NULL AND ts > dispatched_at AND (ts > next_at) IS NOT TRUE
        AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(d.latitude - m.latitude) / 2), 2)
            + cos(radians(m.latitude)) * cos(radians(d.latitude))
            * pow(sin(radians(d.longitude - m.longitude) / 2), 2)))) <= 1
    GROUP BY 1
)
SELECT dispatch_id, vehicle_id, dispatched_at, next_at AS next_dispatched_at,
    CASE WHEN seen_at IS NOT NULL THEN 'telemetry' WHEN next_at IS NOT NULL THEN 'next_dispatch' ELSE 'none' END
        AS evidence,
    CASE WHEN evidence = 'next_dispatch' THEN least(next_at, dispatched_at
        + to_seconds(round(planned_distance_km * 3600.0 / if(origin_depot_id = dest_depot_id, 42, 78))))
        ELSE seen_at END AS inferred_arrival_at,
    seen_at <= promised_arrival_at AS inferred_on_time
FROM silent LEFT JOIN sightings USING (dispatch_id)
