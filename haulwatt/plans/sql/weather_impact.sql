-- uses: driving_intervals
WITH driven AS (
    SELECT coalesce(weather_condition, 'unknown') AS weather_condition, sum(km) AS km, sum(kwh) AS kwh,
        sum(hours) AS hours
    FROM driving_intervals
    GROUP BY 1
), settled AS (
    SELECT coalesce(weather_condition, 'unknown') AS weather_condition, count(*) AS leg_count,
        count(*) FILTER (NOT delivered_on_time) / count(*) AS late_share
    FROM legs LEFT JOIN route_weather ON weather_route_id = route_id AND observed_at = date_trunc('hour', dispatched_at)
    WHERE delivered_on_time IS NOT NULL
    GROUP BY 1
), conditions AS (
    SELECT weather_condition, coalesce(km, 0) AS distance_km, kwh / nullif(km, 0) AS kwh_per_km,
        km / nullif(hours, 0) AS mean_speed_kmh, coalesce(leg_count, 0) AS settled_count, late_share
    FROM driven FULL JOIN settled USING (weather_condition)
)
SELECT conditions.*,
    conditions.kwh_per_km / nullif(clear.kwh_per_km, 0) AS consumption_vs_clear,
    conditions.mean_speed_kmh / nullif(clear.mean_speed_kmh, 0) AS speed_vs_clear,
    conditions.late_share / nullif(clear.late_share, 0) AS late_vs_clear
FROM conditions LEFT JOIN conditions AS clear ON clear.weather_condition = 'clear'
