WITH dispatches AS (
    SELECT region, date_trunc('hour', dispatched_at) AS hour_start, dispatch_id
    FROM legs LEFT JOIN depots ON depot_id = origin_depot_id
), expected AS (
    SELECT DISTINCT region,
        unnest((SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM dispatches))
            AS hour_start
    FROM depots
)
SELECT region, hour_start, count(dispatch_id) AS leg_count
FROM (FROM expected EXCEPT SELECT region, observed_at FROM weather_hours)
LEFT JOIN dispatches USING (region, hour_start)
GROUP BY ALL
