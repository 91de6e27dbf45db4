SELECT date_trunc('hour', ts) AS hour_start, vehicle_type, ingested_by, count(*) AS row_count,
    count(*) FILTER (trigger_type = 'TIMER') AS timer_count,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_count, max(ts) AS last_ts
FROM telemetry
GROUP BY 1, 2, 3
