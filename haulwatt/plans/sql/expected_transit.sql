-- uses: route_weather, resistances
SELECT dispatch_id, weather_condition,
    planned_distance_km / if(origin_depot_id = dest_depot_id, 42, 78) AS nominal_hours,
    nominal_hours * coalesce(resistance, 1) AS expected_hours,
    dispatched_at + to_seconds(round(expected_hours * 3600)) AS expected_arrival_at,
    date_diff('second', expected_arrival_at, promised_arrival_at) AS slack_seconds,
    slack_seconds < 0 AS at_risk
FROM legs
LEFT JOIN route_weather ON weather_route_id = route_id AND observed_at = date_trunc('hour', dispatched_at)
LEFT JOIN resistances USING (weather_condition)
