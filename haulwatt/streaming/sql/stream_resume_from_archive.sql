-- uses: messages
WITH handoff AS (
    FROM messages
    WHERE ingested_by = 'batch_archive' AND cumulative_distance_km IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, event_id DESC) = 1
), applied AS (
    SELECT live.*
    FROM messages AS live LEFT JOIN handoff USING (vehicle_id)
    WHERE live.ingested_by = 'event_hub_stream' AND live.cumulative_distance_km IS NOT NULL
        AND (handoff.ts IS NULL OR (live.ts, live.event_id) > (handoff.ts, handoff.event_id))
)
SELECT vehicle_id, bool_or(NOT is_live) AS has_handoff, count(*) FILTER (is_live) AS live_count, max(ts) AS last_ts,
    last(soc_pct ORDER BY ts, event_id) AS soc_pct,
    last(cumulative_distance_km ORDER BY ts, event_id) AS cumulative_distance_km,
    max(step_km) FILTER (NOT follows_live) AS handoff_step_km,
    coalesce(sum(step_km) FILTER (follows_live AND step_km > 0), 0) AS live_km
FROM (
    SELECT *, ingested_by = 'event_hub_stream' AS is_live, lag(is_live) OVER series AS follows_live,
        cumulative_distance_km - lag(cumulative_distance_km) OVER series AS step_km
    FROM (FROM handoff UNION ALL FROM applied)
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY ts, event_id)
)
GROUP BY vehicle_id
