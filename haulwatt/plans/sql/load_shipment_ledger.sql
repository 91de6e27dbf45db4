-- uses: raw_records
WITH loaded AS (
    SELECT fields['dispatch_id'] AS dispatch_id, fields['shipment_id'] AS shipment_id,
        fields['customer_id'] AS customer_id, fields['vehicle_id'] AS vehicle_id,
        fields['vehicle_type'] AS vehicle_type, fields['route_id'] AS route_id,
        fields['origin_depot_id'] AS origin_depot_id, fields['dest_depot_id'] AS dest_depot_id,
        try_cast(fields['planned_distance_km'] AS INT) AS planned_distance_km,
        try_cast(fields['cargo_weight_kg'] AS INT) AS cargo_weight_kg,
        times['dispatched_at'] AS dispatched_at, times['promised_arrival_at'] AS promised_arrival_at,
        times['actual_arrival_at'] AS actual_arrival_at,
        try_cast(fields['delivered_on_time'] AS BOOLEAN) AS delivered_on_time,
        try_cast(fields['is_deadhead'] AS BOOLEAN) AS is_deadhead
    FROM raw_records
    WHERE feed = 'shipments.ndjson' AND dispatch_id <> '' AND vehicle_id <> '' AND dispatched_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY place DESC) = 1
)
SELECT *, row_number() OVER (ORDER BY dispatched_at, dispatch_id) AS ledger_position
FROM (
    SELECT *, 'file' AS loaded_from FROM loaded
    UNION ALL
    SELECT *, 'stored' FROM legs ANTI JOIN loaded USING (dispatch_id)
)
