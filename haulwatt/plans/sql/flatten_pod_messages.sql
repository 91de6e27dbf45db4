-- uses: raw_records
SELECT fields['event_id'] AS event_id, fields['pod_id'] AS pod_id, times['timestamp'] AS ts,
    try_cast(body ->> '$.perception.objects_detected' AS INT) AS objects_detected,
    try_cast(body ->> '$.perception.closest_object_distance_m' AS DOUBLE) AS closest_object_distance_m,
    try_cast(body ->> '$.path_planning.planned_steering_angle_deg' AS DOUBLE) AS planned_steering_angle_deg,
    try_cast(body ->> '$.path_planning.planned_acceleration_ms2' AS DOUBLE) AS planned_acceleration_ms2,
    body ->> '$.safety.system_health' AS system_health,
    try_cast(body ->> '$.safety.fallback_mode_active' AS BOOLEAN) AS fallback_mode_active,
    try_cast(body ->> '$.safety.emergency_stop_triggered' AS BOOLEAN) AS emergency_stop_triggered,
    try_cast(body ->> '$.safety.disengagement_count' AS INT) AS disengagement_count,
    try_cast(body ->> '$.safety.teleoperation_active' AS BOOLEAN) AS teleoperation_active,
    fields['mission_status'] AS mission_status,
    fields['remote_monitor_id'] AS remote_monitor_id,
    try_cast(fields['safety_confidence_score'] AS DOUBLE) AS safety_confidence_score
FROM (SELECT *, try_cast(raw_text AS JSON) AS body FROM raw_records)
WHERE feed = 'pod_pings.ndjson' AND event_id <> '' AND pod_id <> '' AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY place) = 1
