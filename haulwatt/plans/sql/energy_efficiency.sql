-- uses: intervals
SELECT CASE WHEN grouping(vehicle_id) = 0 THEN 'vehicle' WHEN grouping(oem) = 0 THEN 'oem' ELSE 'fleet' END AS grain,
    coalesce(vehicle_id, oem, 'all') AS member, count(DISTINCT vehicle_id) AS vehicle_count,
    sum(km) AS distance_km, sum(kwh) AS energy_kwh, sum(kwh) / nullif(sum(km), 0) AS kwh_per_km
FROM intervals
WHERE is_valid
GROUP BY GROUPING SETS (vehicle_id, oem, ())
HAVING count(*) > 0
