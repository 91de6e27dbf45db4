-- uses: driving_intervals
SELECT vehicle_id, ts::DATE AS report_date, sum(km) AS distance_km, sum(kwh) AS metered_kwh,
    sum(km * 1.05 * (1 + 0.45 * load_share) * factor) AS expected_kwh,
    metered_kwh / nullif(expected_kwh, 0) AS metered_to_expected
FROM driving_intervals
GROUP BY 1, 2
