-- uses: intervals
SELECT next_event_id AS event_id, vehicle_id, next_ts AS ts, intervals.event_id AS previous_event_id,
    coalesce(kwh < 0, false) AS energy_fell,
    coalesce(km < 0, false) AS distance_fell,
    coalesce(next_health_pct > state_of_health_pct, false) AS health_rose,
    next_feed <> ingested_by AS feed_changed
FROM intervals
WHERE energy_fell OR distance_fell OR health_rose
