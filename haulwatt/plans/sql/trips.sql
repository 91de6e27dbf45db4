-- uses: intervals
SELECT first(event_id ORDER BY place) AS start_event_id, vehicle_id, route_id,
    first(driver_id ORDER BY place) AS driver_id, first(shipment_id ORDER BY place) AS shipment_id,
    min(ts) AS started_at, max(coalesce(next_ts, ts)) AS ended_at, bool_or(next_ts IS NULL) AS is_open,
    count(*) AS message_count, sum(if(is_valid, km, 0)) AS distance_km, sum(if(is_valid, kwh, 0)) AS energy_kwh
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts, event_id) AS place,
        place - row_number() OVER (PARTITION BY vehicle_id, route_id, is_driving ORDER BY ts, event_id) AS run
    FROM intervals
)
WHERE is_driving
GROUP BY vehicle_id, route_id, run
