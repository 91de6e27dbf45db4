-- uses: messages
SELECT received_at::DATE AS received_date, ingested_by, oem, count(*) AS message_count,
    count(*) FILTER (delay < -300) AS future_count, count(*) FILTER (delay > 3600) AS late_count,
    avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('second', ts, received_at) AS delay FROM messages)
GROUP BY 1, 2, 3
