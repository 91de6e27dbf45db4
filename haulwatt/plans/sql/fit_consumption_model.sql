-- uses: driving_intervals
SELECT oem, observation_count,
    (uy * vv - vy * uv) / determinant AS empty_kwh_per_km,
    (vy * uu - uy * uv) / determinant AS full_load_extra_kwh_per_km,
    full_load_extra_kwh_per_km / nullif(empty_kwh_per_km, 0) AS load_penalty
FROM (
    SELECT oem, count(*) AS observation_count, sum(u * u) AS uu, sum(u * v) AS uv, sum(v * v) AS vv,
        sum(u * y) AS uy, sum(v * y) AS vy, if(uv * uv >= 0.999999 * uu * vv, NULL, uu * vv - uv * uv) AS determinant
    FROM (
        SELECT oem, sum(kwh) AS y, sum(km * factor) AS u, sum(km * factor * load_share) AS v
        FROM driving_intervals
        GROUP BY oem, vehicle_id, date_trunc('hour', ts)
    )
    GROUP BY oem
)
