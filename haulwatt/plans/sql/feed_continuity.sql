-- uses: messages
SELECT vehicle_id, feed AS from_feed, lead(feed) OVER series AS to_feed,
    ts AS last_at, lead(ts) OVER series AS first_at, date_diff('second', last_at, first_at) AS gap_seconds,
    lead(cumulative_distance_km) OVER series - cumulative_distance_km AS step_km,
    lead(cumulative_energy_kwh) OVER series - cumulative_energy_kwh AS step_kwh,
    step_km < 0 OR step_kwh < 0 AS counter_fell
FROM (
    SELECT *, 'daily_rollup' AS feed, report_date::TIMESTAMPTZ AS ts FROM vehicle_days
    UNION ALL BY NAME
    SELECT *, ingested_by AS feed FROM messages
    WHERE ingested_by IN ('batch_archive', 'event_hub_stream') AND cumulative_distance_km IS NOT NULL
)
WINDOW series AS (
    PARTITION BY vehicle_id
    ORDER BY list_position(['daily_rollup', 'batch_archive', 'event_hub_stream'], feed), ts, event_id
)
QUALIFY to_feed <> from_feed
