-- uses: messages
SELECT vehicle_id, report_date, vehicle_type,
    CASE vehicle_type WHEN 'human_driven' THEN 1440 WHEN 'autonomous_pod' THEN 17280 END::BIGINT AS expected_count,
    coalesce(timers, 0) AS observed_count,
    observed_count / expected_count AS completeness
FROM (
    SELECT *, unnest((SELECT generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY) FROM telemetry))::DATE
        AS report_date
    FROM vehicles
)
LEFT JOIN (
    SELECT vehicle_id, ts::DATE AS report_date, count(*) AS timers FROM messages WHERE trigger_type = 'TIMER'
        GROUP BY ALL
) USING (vehicle_id, report_date)
