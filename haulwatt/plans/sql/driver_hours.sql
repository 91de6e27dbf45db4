-- uses: day_slices
-- A driver is at the wheel in every second that any of their intervals covers.
WITH driven AS (FROM day_slices WHERE is_driving AND driver_id IS NOT NULL),
at_the_wheel AS (
    SELECT driver_id, report_date, count(DISTINCT moment) AS driving_seconds
    FROM (SELECT *, epoch(date_trunc('second', greatest(ts, midnight))) + unnest(range(covered)) AS moment FROM driven)
    GROUP BY 1, 2
)
SELECT driver_id, report_date, count(DISTINCT vehicle_id) AS vehicle_count, driving_seconds,
    sum(covered)::BIGINT - driving_seconds AS overlap_seconds,
    sum(km * covered / seconds) AS distance_km, driving_seconds > 9 * 3600 AS over_limit
FROM driven JOIN at_the_wheel USING (driver_id, report_date)
GROUP BY driver_id, report_date, driving_seconds
