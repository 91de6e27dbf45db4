-- uses: messages
SELECT event_id, vehicle_id, ingested_by, ts, cumulative_distance_km, milestone
FROM (
    SELECT *, round(cumulative_distance_km * 10) AS tenths,
        floor((tenths - first(tenths) OVER (PARTITION BY vehicle_id, ingested_by ORDER BY ts, event_id)) / 500)::BIGINT
            AS milestone
    FROM messages
    WHERE cumulative_distance_km IS NOT NULL
)
QUALIFY milestone > 0 AND milestone > max(milestone) OVER (
    PARTITION BY vehicle_id, ingested_by ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
