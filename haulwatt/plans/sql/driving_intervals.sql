-- uses: intervals, route_weather
-- Valid intervals on the road, with their weather and load.
SELECT intervals.*, weather_condition,
    coalesce(consumption_factor, 1) AS factor,
    coalesce(cargo_weight_kg, 0) / greatest(coalesce(payload_capacity_kg, 26000), 1) AS load_share
FROM intervals
LEFT JOIN vehicles USING (vehicle_id)
LEFT JOIN route_weather ON weather_route_id = route_id AND observed_at = date_trunc('hour', ts)
WHERE is_valid AND is_driving
