-- uses: chemistries
SELECT DISTINCT vehicle_id, report_date, oem, vehicle_type, battery_capacity_kwh, home_depot_id, region AS home_region,
    coalesce(payload_capacity_kg, 26000) AS payload_capacity_kg, chemistries.*,
    battery_capacity_kwh * state_of_health_pct / 100 AS effective_capacity_kwh
FROM vehicle_days
LEFT JOIN vehicles USING (vehicle_id)
LEFT JOIN depots ON depot_id = home_depot_id
LEFT JOIN chemistries AS listed ON listed.spec_chemistry = battery_chemistry
LEFT JOIN chemistries ON chemistries.spec_chemistry = coalesce(listed.spec_chemistry, 'NMC')
