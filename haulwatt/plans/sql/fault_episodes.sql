-- uses: fault_reports
SELECT vehicle_id, code, episode_number, min(ts) AS started_at, max(ts) AS last_seen_at,
    date_diff('second', min(ts), max(ts)) AS lit_seconds, count(*) AS report_count,
    first(gap ORDER BY ts) AS quiet_seconds
FROM (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 960) OVER (PARTITION BY vehicle_id, code ORDER BY ts)
        AS episode_number
    FROM (
        SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY vehicle_id, code ORDER BY ts), ts) AS gap
        FROM fault_reports
    )
)
GROUP BY vehicle_id, code, episode_number
