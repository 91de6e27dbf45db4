-- uses: lookup_entries, raw_records
SELECT feed AS file_name, coalesce(sender, nullif(fields['vehicle_id'], '')) AS message_key,
    row_number() OVER (PARTITION BY feed, coalesce(sender, fields['vehicle_id']) ORDER BY place) AS key_position,
    raw_text AS body
FROM raw_records
WHERE enqueued_at IS NULL AND coalesce(sender, fields['vehicle_id']) <> '' AND feed IN (
    SELECT fields['file'] FROM lookup_entries WHERE file_name = 'manifest.json' AND fields['format'] = 'ndjson'
)
