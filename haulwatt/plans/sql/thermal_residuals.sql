-- uses: intervals
SELECT next_event_id AS event_id, vehicle_id, next_ts AS ts,
    CASE WHEN is_charging THEN 'charging' WHEN is_driving THEN 'driving' ELSE 'resting' END AS activity,
    next_temp_c AS battery_temp_c,
    CASE WHEN is_charging THEN least(48, earlier + 1.4 * hours * taper)
         WHEN is_driving THEN least(52, earlier + 0.02 * kwh)
         ELSE earlier + (12 - earlier) * least(hours, 1) * 0.3 END AS expected_temp_c
FROM (SELECT *, battery_temp_c AS earlier FROM intervals)
WHERE is_valid AND abs(next_temp_c - expected_temp_c) > 3
