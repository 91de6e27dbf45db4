-- uses: messages
-- Every message with the step to its vehicle's next one.
SELECT *,
    lead(event_id) OVER series AS next_event_id,
    lead(ts) OVER series AS next_ts,
    lead(ingested_by) OVER series AS next_feed,
    lead(soc_pct) OVER series AS next_soc_pct,
    lead(state_of_health_pct) OVER series AS next_health_pct,
    lead(battery_temp_c) OVER series AS next_temp_c,
    lead(latitude) OVER series AS next_latitude,
    lead(longitude) OVER series AS next_longitude,
    lead(cumulative_distance_km) OVER series - cumulative_distance_km AS km,
    lead(cumulative_energy_kwh) OVER series - cumulative_energy_kwh AS kwh,
    date_diff('second', ts, next_ts) AS seconds,
    seconds / 3600 AS hours,
    coalesce(next_feed = ingested_by AND km >= 0 AND kwh >= 0, false) AS is_valid
FROM messages
WINDOW series AS (PARTITION BY vehicle_id ORDER BY ts, event_id)
