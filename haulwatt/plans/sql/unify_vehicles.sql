-- uses: lookup_entries
SELECT vehicle_id, vehicle_type, oem, model, battery_capacity_kwh,
    coalesce(purchase_date, deployment_date) AS in_service_at, home_depot_id, initial_state_of_health_pct,
    battery_chemistry, payload_capacity_kg, false AS is_new
FROM vehicles
UNION ALL
SELECT coalesce(nullif(fields['truck_id'], ''), nullif(fields['pod_id'], '')) AS delivered_id,
    if(file_name = 'trucks.json', 'human_driven', 'autonomous_pod'), fields['oem'], fields['model'],
    try_cast(fields['battery_capacity_kwh'] AS INT),
    coalesce(try_cast(fields['purchase_date'] AS TIMESTAMPTZ), try_cast(fields['deployment_date'] AS TIMESTAMPTZ)),
    fields['home_depot_id'], try_cast(fields['initial_state_of_health_pct'] AS DOUBLE), fields['battery_chemistry'],
    try_cast(fields['payload_capacity_kg'] AS INT), true
FROM lookup_entries
WHERE file_name IN ('trucks.json', 'autonomous_pods.json')
    AND delivered_id IS NOT NULL AND delivered_id NOT IN (SELECT vehicle_id FROM vehicles)
QUALIFY row_number() OVER (PARTITION BY delivered_id ORDER BY file_name = 'trucks.json', place DESC) = 1
