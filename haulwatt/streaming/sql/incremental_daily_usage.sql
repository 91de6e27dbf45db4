-- uses: intervals
SELECT vehicle_id, ts::DATE AS report_date, count(*) AS interval_count, sum(km) AS distance_km, sum(kwh) AS energy_kwh
FROM intervals
WHERE is_valid
GROUP BY 1, 2
