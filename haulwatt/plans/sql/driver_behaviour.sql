-- uses: intervals
SELECT driver_id, home_depot_id,
    count(DISTINCT (vehicle_id, ts)) FILTER (list_contains(alerts, 'harsh_braking')) AS harsh_braking,
    count(DISTINCT (vehicle_id, ts)) FILTER (list_contains(alerts, 'harsh_acceleration')) AS harsh_acceleration,
    count(DISTINCT (vehicle_id, ts)) FILTER (list_contains(alerts, 'over_speed')) AS over_speed,
    sum(if(is_valid, km, 0)) AS distance_km,
    100 * (harsh_braking + harsh_acceleration + over_speed) / nullif(distance_km, 0) AS events_per_100km
FROM intervals LEFT JOIN drivers USING (driver_id)
WHERE is_driving AND driver_id IS NOT NULL
GROUP BY 1, 2
