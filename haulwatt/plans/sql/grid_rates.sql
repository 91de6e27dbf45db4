-- uses: lookup_entries
-- The entries of the tariff and carbon files. is_current marks the last entry of each hour.
SELECT file_name, fields['price_zone'] AS price_zone, fields['day_type'] AS day_type,
    coalesce(try_cast(fields['hour_of_day'] AS INT), try_cast(fields['datetime_hour'][12:13] AS INT)) AS hour_of_day,
    try_cast(fields['price_sek_per_kwh'] AS DECIMAL(10, 4)) AS price,
    try_cast(fields['carbon_intensity_gco2_per_kwh'] AS DOUBLE) AS intensity,
    place = max(place) OVER (PARTITION BY file_name, price_zone, day_type, hour_of_day) AS is_current
FROM lookup_entries
WHERE file_name IN ('tariffs.json', 'grid_carbon_intensity.json', 'grid_carbon_dated.json')
