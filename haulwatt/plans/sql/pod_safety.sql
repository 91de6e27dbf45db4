-- uses: intervals
SELECT vehicle_id, ts::DATE AS report_date, count(*) AS message_count,
    count(*) FILTER (safety.system_health = 'degraded') / count(*) AS degraded_share,
    count(*) FILTER (safety.fallback_mode_active) / count(*) AS fallback_share,
    count(*) FILTER (safety.teleoperation_active) / count(*) AS teleoperation_share,
    count(*) FILTER (safety.emergency_stop_triggered) AS emergency_stops,
    sum(coalesce(safety.disengagement_count, 0))::BIGINT AS disengagements,
    min(perception.closest_object_distance_m) AS closest_object_m,
    avg(safety_confidence_score) AS mean_confidence,
    sum(if(is_valid, km, 0)) AS distance_km,
    1000 * disengagements / nullif(distance_km, 0) AS disengagements_per_1000km
FROM intervals
WHERE vehicle_type = 'autonomous_pod'
GROUP BY 1, 2
