-- uses: raw_records
SELECT place AS sequence_number, enqueued_at,
    CASE WHEN fields IS NULL THEN 'dead_letter' WHEN fields['message_type'] = 'shipment' THEN 'shipment'
         WHEN fields['ingested_by'] = 'daily_rollup' THEN 'rollup' WHEN sender IS NOT NULL THEN 'telemetry'
         ELSE 'dead_letter' END AS kind,
    coalesce(sender, nullif(fields['vehicle_id'], '')) AS vehicle_id,
    coalesce(vehicle_id = message_key, false) AS key_matches
FROM raw_records
WHERE feed = 'hub'
