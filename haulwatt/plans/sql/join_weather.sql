-- uses: messages
SELECT event_id, vehicle_id, ts, depots.region, weather_condition, air_temp_c, consumption_factor
FROM messages
LEFT JOIN routes USING (route_id)
LEFT JOIN vehicles USING (vehicle_id)
LEFT JOIN depots ON depot_id = if(is_driving, origin, home_depot_id)
LEFT JOIN (SELECT DISTINCT * FROM weather_hours) AS weather
    ON weather.region = depots.region AND observed_at = date_trunc('hour', ts)
