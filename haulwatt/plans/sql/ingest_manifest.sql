-- uses: lookup_entries, raw_records
SELECT folder, listed.file_name, file_format, if(bytes IS NULL, 'missing', 'loaded') AS status,
    coalesce(records, 0)::BIGINT AS record_count, coalesce(bad, 0)::BIGINT AS bad_count,
    coalesce(bytes, 0)::BIGINT AS byte_count
FROM (
    SELECT DISTINCT fields['folder'] AS folder, fields['file'] AS file_name, fields['format'] AS file_format
    FROM lookup_entries
    WHERE lookup_entries.file_name = 'manifest.json'
) AS listed
LEFT JOIN (
    SELECT feed AS file_name, true AS is_lines, count(fields) AS records,
        count(*) FILTER (fields IS NULL AND regexp_matches(raw_text, '\S')) AS bad, sum(strlen(raw_text) + 1) AS bytes
    FROM raw_records
    WHERE enqueued_at IS NULL
    GROUP BY feed
    UNION ALL
    SELECT file_name, false,
        CASE json_type(document) WHEN 'ARRAY' THEN json_array_length(document) WHEN 'OBJECT' THEN 1 END AS records,
        (records IS NULL)::INT, strlen(file_text)
    FROM lookup_documents
) AS found ON found.file_name = listed.file_name AND is_lines = (file_format IS NOT DISTINCT FROM 'ndjson')
