-- uses: fault_episodes
SELECT coalesce(oem, 'unknown') AS oem, code, count(DISTINCT vehicle_id) AS vehicle_count, count(*) AS episode_count,
    sum(report_count)::BIGINT AS report_count, sum(report_count) / count(*) AS reports_per_episode,
    sum(lit_seconds)::BIGINT AS lit_seconds, max(lit_seconds) AS longest_seconds
FROM fault_episodes LEFT JOIN vehicles USING (vehicle_id)
GROUP BY 1, 2
