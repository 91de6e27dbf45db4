-- uses: raw_records
SELECT feed AS feed_name, count(*) AS row_count, sum(size)::BIGINT AS byte_count, max(size) AS max_row_bytes,
    min(moment) AS first_at, max(moment) AS last_at,
    row_count / nullif((epoch_us(last_at) - epoch_us(first_at)) / 1e6, 0) AS rows_per_second
FROM (
    SELECT feed, coalesce(strlen(raw_text), 0) + 1 AS size,
        coalesce(enqueued_at, times['timestamp'], times['dispatched_at'], times['observed_at'], dated::TIMESTAMPTZ)
            AS moment
    FROM raw_records
)
GROUP BY feed
