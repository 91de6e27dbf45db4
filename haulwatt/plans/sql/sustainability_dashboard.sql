-- uses: leg_energy, charging_hour_slices, customer_terms
WITH carbon AS (FROM grid_rates WHERE file_name = 'grid_carbon_intensity.json'), hauled AS (
    SELECT coalesce(legs.customer_id, '(none)') AS customer_id, measured_kwh,
        cargo_weight_kg / 1000 * measured_km AS freight,
        coalesce(
            (SELECT sum(grid_kwh * gco2_per_kwh) / nullif(sum(grid_kwh), 0) FROM charging_hour_slices AS slices
             WHERE slices.vehicle_id = legs.vehicle_id AND gco2_per_kwh IS NOT NULL),
            (SELECT avg(intensity) FROM vehicles JOIN depots ON depot_id = home_depot_id
                JOIN carbon ON price_zone = region
             WHERE vehicles.vehicle_id = legs.vehicle_id),
            (SELECT avg(intensity) FROM carbon)
        ) AS vehicle_intensity
    FROM leg_energy JOIN legs USING (dispatch_id)
    WHERE interval_count > 0
)
SELECT customer_id, count(*) AS leg_count, sum(measured_kwh) AS energy_kwh, sum(freight) AS tonne_km,
    sum(measured_kwh / 0.94 * vehicle_intensity / 1000) AS electric_co2_kg,
    tonne_km * diesel_gco2_per_tonkm / 1000 AS diesel_co2_kg,
    diesel_co2_kg - electric_co2_kg AS avoided_co2_kg
FROM hauled LEFT JOIN customer_terms USING (customer_id)
GROUP BY customer_id, diesel_gco2_per_tonkm
