-- uses: parsed_pings, last_messages
WITH live AS (
    FROM parsed_pings
    WHERE feed = 'hub' AND ts BETWEEN enqueued_at - INTERVAL 1 HOUR AND enqueued_at + INTERVAL 5 MINUTE
        AND (soc_pct IN (0, 100) OR cargo_weight_kg IS NULL OR (latitude = 0 AND longitude = 0)) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY place) = 1
), positions AS (
    FROM (
        SELECT vehicle_id, 'handoff' AS state_from, ts, event_id, latitude, longitude, soc_pct FROM last_messages
        UNION ALL
        SELECT vehicle_id, 'live', ts, event_id, latitude, longitude, soc_pct FROM live
    )
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, event_id DESC, state_from) = 1
), changes AS (
    SELECT fields['dispatch_id'] AS dispatch_id, fields['vehicle_id'] AS vehicle_id,
        times['dispatched_at'] AS dispatched_at, fields['dest_depot_id'] AS dest_depot_id,
        times['promised_arrival_at'] AS promised_arrival_at, times['actual_arrival_at'] AS actual_arrival_at,
        try_cast(fields['change_seq'] AS BIGINT) AS change_seq
    FROM raw_records
    WHERE feed = 'hub' AND fields['message_type'] = 'shipment' AND change_seq IS NOT NULL
        AND dispatch_id <> '' AND vehicle_id <> '' AND dispatched_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY change_seq DESC, place) = 1
), applied AS (
    SELECT changes.*,
        legs.dispatch_id IS NOT NULL AND legs.actual_arrival_at IS NULL AND changes.actual_arrival_at IS NOT NULL
            AS closed
    FROM changes LEFT JOIN legs ON legs.dispatch_id = changes.dispatch_id
    WHERE changes.actual_arrival_at IS NOT NULL OR legs.actual_arrival_at IS NULL
), last_legs AS (
    SELECT *, count(*) FILTER (closed) OVER (PARTITION BY vehicle_id) AS closed_count
    FROM (FROM applied UNION ALL BY NAME FROM legs ANTI JOIN applied USING (dispatch_id))
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY dispatched_at DESC, dispatch_id DESC) = 1
)
SELECT vehicle_id, state_from, ts AS last_ts, latitude, longitude, soc_pct, dispatch_id, dest_depot_id,
    promised_arrival_at, actual_arrival_at, coalesce(closed_count, 0) AS closed_since_handoff
FROM positions FULL JOIN last_legs USING (vehicle_id)
