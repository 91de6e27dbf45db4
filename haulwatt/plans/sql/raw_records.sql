-- Archive lines and hub bodies. fields is null unless the text is a JSON object; times holds its valid instants.
SELECT *,
    CASE WHEN json_type(try_cast(raw_text AS JSON)) = 'OBJECT'
         THEN json_transform(raw_text, '"MAP(VARCHAR, VARCHAR)"') END AS fields,
    map(map_keys(fields), [
        CASE WHEN regexp_full_match(item, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?')
             THEN try_cast(item AS TIMESTAMPTZ) END
        FOR item IN map_values(fields)
    ]) AS times,
    CASE WHEN regexp_full_match(fields['date'], '\d{4}-\d\d-\d\d') THEN try_cast(fields['date'] AS DATE) END AS dated,
    feed IN ('truck_pings.ndjson', 'pod_pings.ndjson') AS is_ping_file,
    coalesce(nullif(fields['truck_id'], ''), nullif(fields['pod_id'], '')) AS sender
FROM (
    SELECT file_name AS feed, line_id AS place, line_text AS raw_text, NULL AS enqueued_at, NULL AS message_key
    FROM archive_lines
    UNION ALL
    SELECT 'hub', sequence_number, body, enqueued_at, message_key FROM hub_messages
)
