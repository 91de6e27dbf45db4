-- uses: day_slices
SELECT vehicle_id, report_date,
    sum(if(is_driving, covered, 0))::BIGINT AS driving_seconds,
    sum(if(is_charging, covered, 0))::BIGINT AS charging_seconds,
    sum(if(is_driving OR is_charging, 0, covered))::BIGINT AS idle_seconds,
    driving_seconds / sum(covered) AS driving_share, charging_seconds / sum(covered) AS charging_share,
    sum(km * covered / seconds) AS distance_km
FROM day_slices
GROUP BY 1, 2
