-- The weather on each route in each hour: that of its listed origin's region.
SELECT DISTINCT route_id AS weather_route_id, observed_at, weather_condition, consumption_factor
FROM routes JOIN depots ON depot_id = origin JOIN weather_hours USING (region)
