-- uses: raw_records, lookup_entries, load_dialects
WITH sorted AS (
    SELECT place AS line_id, feed AS file_name,
        CASE WHEN fields['event_id'] <> '' AND sender IS NOT NULL AND times['timestamp'] IS NOT NULL
                 THEN {name: 'telemetry', key: [fields['event_id']], subject: sender, event_at: times['timestamp'],
                       reading: try_cast(fields[soc_key] AS DOUBLE)}
             WHEN fields['dispatch_id'] <> '' AND fields['vehicle_id'] <> '' AND times['dispatched_at'] IS NOT NULL
                 THEN {name: 'legs', key: [fields['dispatch_id']], subject: fields['vehicle_id'],
                       event_at: times['dispatched_at'], reading: try_cast(fields['cargo_weight_kg'] AS INT)::DOUBLE}
             WHEN fields['vehicle_id'] <> '' AND dated IS NOT NULL
                 THEN {name: 'vehicle_days', key: [fields['vehicle_id'], dated::VARCHAR], subject: fields['vehicle_id'],
                       event_at: dated::TIMESTAMPTZ, reading: try_cast(fields['state_of_health_pct'] AS DOUBLE)}
             WHEN fields['region'] <> '' AND times['observed_at'] IS NOT NULL
                 THEN {name: 'weather_hours', key: [fields['region'], times['observed_at']::VARCHAR],
                       subject: fields['region'], event_at: times['observed_at'],
                       reading: try_cast(fields['air_temp_c'] AS DOUBLE)}
        END AS fact
    FROM raw_records
    LEFT JOIN load_dialects AS dialect ON dialect.file_name = 'oem_config.json' AND dialect.oem = fields['oem']
    WHERE enqueued_at IS NULL AND regexp_matches(raw_text, '\S') AND feed IN (
        SELECT listed.fields['file'] FROM lookup_entries AS listed
        WHERE listed.file_name = 'manifest.json' AND listed.fields['format'] = 'ndjson'
    )
)
SELECT line_id, file_name, coalesce(fact.name, 'quarantine') AS table_name,
    CASE WHEN fact IS NOT NULL THEN count(*) OVER copies END AS copy_count,
    fact.subject AS subject_id, fact.event_at AS event_at, fact.reading AS reading
FROM sorted
WINDOW copies AS (PARTITION BY fact.name, fact.key)
QUALIFY fact IS NULL OR line_id = if(fact.name = 'telemetry', min(line_id) OVER copies, max(line_id) OVER copies)
