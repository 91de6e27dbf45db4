-- uses: raw_records
SELECT fields['event_id'] AS event_id, count(*) FILTER (is_ping_file) AS sent_count,
    count(*) FILTER (feed = 'hub') AS received_count,
    CASE WHEN sent_count = 0 THEN 'unexpected' WHEN received_count = 0 THEN 'lost'
         WHEN received_count > 1 THEN 'duplicated' ELSE 'delivered' END AS status,
    min(enqueued_at) AS first_enqueued_at
FROM raw_records
WHERE (is_ping_file OR feed = 'hub') AND event_id <> ''
GROUP BY 1
