-- uses: last_changes, messages
WITH steps AS (
    SELECT leg.*, ts, event_id,
        if(ingested_by = lag(ingested_by) OVER en_route,
           greatest(cumulative_distance_km - lag(cumulative_distance_km) OVER en_route, 0), 0) AS rise_km
    FROM last_changes AS leg JOIN messages USING (vehicle_id, shipment_id, route_id)
    WHERE promised_arrival_at IS NOT NULL AND isfinite(cumulative_distance_km)
        AND ts >= dispatched_at AND (ts < actual_arrival_at) IS NOT FALSE
    WINDOW en_route AS (PARTITION BY dispatch_id ORDER BY ts, event_id)
), estimates AS (
    SELECT *, sum(rise_km) OVER (PARTITION BY dispatch_id ORDER BY ts, event_id) AS driven_km,
        ts + to_seconds(round(
            greatest(planned_distance_km - driven_km, 0) / if(origin_depot_id = dest_depot_id, 42, 78) * 3600
        )) AS estimated_arrival_at,
        estimated_arrival_at > promised_arrival_at AS warns
    FROM steps
)
SELECT dispatch_id, vehicle_id, customer_id, promised_arrival_at, actual_arrival_at, count(*) AS ping_count,
    count(*) FILTER (warns) AS warning_count, min(ts) FILTER (warns) AS first_warned_at,
    last(driven_km ORDER BY ts, event_id) AS driven_km,
    last(estimated_arrival_at ORDER BY ts, event_id) AS estimated_arrival_at
FROM estimates
GROUP BY ALL
