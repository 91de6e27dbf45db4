-- uses: customer_terms, load_dialects, resistances
WITH used (table_name, column_name, lookup, missing_value) AS (
    SELECT 'telemetry', 'vehicle_id', 'vehicle', vehicle_id FROM telemetry
    UNION ALL SELECT 'telemetry', 'route_id', 'route', route_id FROM telemetry
    UNION ALL SELECT 'telemetry', 'customer_id', 'customer', customer_id FROM telemetry
    UNION ALL SELECT 'telemetry', 'driver_id', 'driver', driver_id FROM telemetry
    UNION ALL SELECT 'telemetry', 'oem', 'maker', oem FROM telemetry
    UNION ALL SELECT 'legs', 'vehicle_id', 'vehicle', vehicle_id FROM legs
    UNION ALL SELECT 'legs', 'route_id', 'route', route_id FROM legs
    UNION ALL SELECT 'legs', 'customer_id', 'customer', customer_id FROM legs
    UNION ALL SELECT 'vehicle_days', 'vehicle_id', 'vehicle', vehicle_id FROM vehicle_days
    UNION ALL SELECT 'vehicles', 'oem', 'maker', oem FROM vehicles
    UNION ALL SELECT 'vehicles', 'home_depot_id', 'depot', home_depot_id FROM vehicles
    UNION ALL SELECT 'routes', 'origin', 'depot', origin FROM routes
    UNION ALL SELECT 'routes', 'dest', 'depot', dest FROM routes
    UNION ALL SELECT 'weather_hours', 'weather_condition', 'weather', weather_condition FROM weather_hours
), known (lookup, missing_value) AS (
    SELECT 'vehicle', vehicle_id FROM vehicles
    UNION ALL SELECT 'route', route_id FROM routes
    UNION ALL SELECT 'customer', customer_id FROM customer_terms
    UNION ALL SELECT 'driver', driver_id FROM drivers
    UNION ALL SELECT 'maker', oem FROM load_dialects WHERE file_name = 'oem_config.json'
    UNION ALL SELECT 'depot', depot_id FROM depots
    UNION ALL SELECT 'weather', weather_condition FROM resistances
)
SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM used ANTI JOIN known USING (lookup, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
