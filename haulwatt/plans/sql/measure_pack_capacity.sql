-- uses: intervals
SELECT vehicle_id, vehicles.oem, count(event_id) AS interval_count, coalesce(sum(kwh), 0) AS energy_kwh,
    round(coalesce(sum(soc_pct - next_soc_pct), 0), 3) AS soc_drop_pct,
    CASE WHEN soc_drop_pct >= 20 THEN 100 * energy_kwh / soc_drop_pct END AS measured_capacity_kwh,
    CASE WHEN battery_capacity_kwh > 0 THEN 100 * measured_capacity_kwh / battery_capacity_kwh END AS measured_soh_pct,
    avg(state_of_health_pct) AS reported_soh_pct
FROM vehicles
LEFT JOIN (
    FROM intervals
    WHERE is_valid AND is_driving AND seconds <= 300
        AND soc_pct > 0 AND soc_pct < 100 AND next_soc_pct > 0 AND next_soc_pct < 100
) USING (vehicle_id)
GROUP BY vehicle_id, vehicles.oem, battery_capacity_kwh
