-- uses: raw_records, load_dialects
-- Every acceptable copy of a ping in the ping files or on the hub.
SELECT feed, place, enqueued_at,
    fields['event_id'] AS event_id,
    sender AS vehicle_id,
    fields['vehicle_type'] AS vehicle_type,
    fields['oem'] AS oem,
    dialect.oem IS NOT NULL AS known_oem,
    times['timestamp'] AS ts,
    fields['trigger_type'] AS trigger_type,
    fields['ingested_by'] AS ingested_by,
    try_cast(fields[soc_key] AS DOUBLE) AS soc_pct,
    try_cast(fields[speed_key] AS DOUBLE) AS speed_kmh,
    try_cast(fields[energy_key] AS DOUBLE) AS oem_energy_kwh,
    try_cast(fields['latitude'] AS DOUBLE) AS latitude,
    try_cast(fields['longitude'] AS DOUBLE) AS longitude,
    try_cast(fields['battery_temp_c'] AS DOUBLE) AS battery_temp_c,
    try_cast(fields['ambient_temp_c'] AS DOUBLE) AS ambient_temp_c,
    try_cast(fields['cargo_weight_kg'] AS INT) AS cargo_weight_kg,
    try_cast(fields['is_charging'] AS BOOLEAN) AS is_charging,
    try_cast(fields['charge_power_kw'] AS DOUBLE) AS charge_power_kw,
    fields['charge_session_id'] AS charge_session_id,
    try_cast(fields['cumulative_energy_kwh'] AS DOUBLE) AS cumulative_energy_kwh,
    try_cast(fields['cumulative_distance_km'] AS DOUBLE) AS cumulative_distance_km,
    try_cast(fields['state_of_health_pct'] AS DOUBLE) AS state_of_health_pct,
    fields['route_id'] AS route_id,
    fields['shipment_id'] AS shipment_id,
    fields['customer_id'] AS customer_id,
    fields['driver_id'] AS driver_id,
    [
        {code: CASE WHEN json_type(alert) = 'OBJECT' THEN alert ->> 'code' ELSE alert ->> '$' END,
         severity: alert ->> 'severity'}
        FOR alert IN json_extract(try_cast(fields['alerts'] AS JSON), '$[*]')
    ] AS alerts
FROM raw_records
LEFT JOIN load_dialects AS dialect ON dialect.file_name = 'oem_config.json' AND dialect.oem = fields['oem']
WHERE (is_ping_file OR feed = 'hub') AND fields['event_id'] <> '' AND sender IS NOT NULL
    AND times['timestamp'] IS NOT NULL
