-- uses: charging_hour_slices
SELECT hour_start::DATE AS charge_date, price_zone, count(DISTINCT vehicle_id) AS vehicle_count,
    sum(grid_kwh) AS grid_kwh,
    sum(if(tariff_band = 'peak', grid_kwh, 0)) / sum(grid_kwh) AS peak_share,
    coalesce(sum(grid_kwh * price_sek_per_kwh), 0) AS cost_sek,
    sum(if(price_sek_per_kwh IS NULL, grid_kwh, 0)) AS unpriced_kwh,
    coalesce(sum(grid_kwh * gco2_per_kwh / 1000), 0) AS co2_kg,
    sum(grid_kwh * gco2_per_kwh) / sum(grid_kwh) FILTER (gco2_per_kwh IS NOT NULL) AS mean_gco2_per_kwh
FROM charging_hour_slices
GROUP BY 1, 2
