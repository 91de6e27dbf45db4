-- uses: conform_archive_telemetry
SELECT coalesce(oem, 'unknown') AS oem, count(DISTINCT vehicle_id) AS vehicle_count,
    sum(km) AS distance_km, sum(kwh) AS energy_kwh, sum(kwh) / nullif(sum(km), 0) AS kwh_per_km
FROM (
    SELECT oem, vehicle_id,
        coalesce(oem_energy_kwh, cumulative_energy_kwh) AS meter,
        lead(meter) OVER series - meter AS kwh,
        lead(cumulative_distance_km) OVER series - cumulative_distance_km AS km,
        lead(ingested_by) OVER series = ingested_by AS same_feed
    FROM conform_archive_telemetry
    WHERE (soc_pct IN (0, 100) OR cargo_weight_kg IS NULL OR (latitude = 0 AND longitude = 0)) IS NOT TRUE
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY ts, event_id)
)
WHERE same_feed AND km >= 0 AND kwh >= 0
GROUP BY 1
