-- uses: grid_rates
SELECT file_name, price_zone, hour_of_day, avg(intensity) AS carbon_intensity_gco2_per_kwh, count(*) AS entry_count
FROM grid_rates
WHERE file_name <> 'tariffs.json' AND price_zone IS NOT NULL AND hour_of_day IS NOT NULL AND intensity IS NOT NULL
GROUP BY ALL
