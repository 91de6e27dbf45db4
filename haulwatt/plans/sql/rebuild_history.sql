-- uses: messages, last_messages
SELECT output_name, stage, count(subject) AS row_count, count(DISTINCT subject) AS subject_count,
    min(moment) AS first_at, max(moment) AS last_at
FROM (VALUES ('daily_rollup', 'rollup'), ('truck_pings', 'pings'), ('pod_pings', 'pings'), ('shipments', 'pings'),
             ('handoff', 'pings'), ('weather_hourly', 'weather')) AS outputs (output_name, stage)
LEFT JOIN (
    SELECT DISTINCT 'daily_rollup' AS output_name, vehicle_id AS subject, report_date::TIMESTAMPTZ AS moment
    FROM vehicle_days
    UNION ALL SELECT 'truck_pings', vehicle_id, ts FROM messages WHERE vehicle_type = 'human_driven'
    UNION ALL SELECT 'pod_pings', vehicle_id, ts FROM messages WHERE vehicle_type = 'autonomous_pod'
    UNION ALL SELECT 'shipments', vehicle_id, dispatched_at FROM legs
    UNION ALL SELECT 'handoff', vehicle_id, ts FROM last_messages
    UNION ALL SELECT DISTINCT 'weather_hourly', region, observed_at FROM weather_hours
) USING (output_name)
GROUP BY ALL
