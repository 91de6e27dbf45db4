-- uses: charge_sessions
SELECT coalesce(oem, 'unknown') AS oem, coalesce(battery_chemistry, 'unknown') AS battery_chemistry,
    count(*) AS session_count, count(*) FILTER (is_fast) AS fast_session_count,
    fast_session_count / session_count AS fast_session_share,
    sum(grid_kwh) AS grid_kwh, sum(if(is_fast, grid_kwh, 0)) AS fast_grid_kwh,
    fast_grid_kwh / nullif(sum(grid_kwh), 0) AS fast_energy_share
FROM charge_sessions LEFT JOIN vehicles USING (vehicle_id)
GROUP BY 1, 2
