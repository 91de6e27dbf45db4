SELECT vehicle_id, count(*) AS day_count, max(report_date) AS last_report_date, arg_max(health, day) AS last_soh_pct,
    CASE WHEN count(*) < 2 THEN NULL WHEN min(health) = max(health) THEN 0 ELSE regr_slope(health, day) END
        AS slope_per_day,
    avg(health) + slope_per_day * (max(day) - avg(day)) AS fitted_soh_pct,
    CASE WHEN slope_per_day < 0 THEN greatest(0, (80 - fitted_soh_pct) / slope_per_day) END AS days_to_end_of_life
FROM (
    SELECT DISTINCT vehicle_id, report_date, state_of_health_pct AS health, report_date - DATE '1970-01-01' AS day
    FROM vehicle_days
)
GROUP BY vehicle_id
