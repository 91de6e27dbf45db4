-- uses: raw_records, resistances
SELECT region, observed_at, weather_condition, air_temp_c, consumption_factor,
    CASE weather_condition WHEN 'snow' THEN 'snow_covered' WHEN 'rain' THEN 'wet' ELSE 'dry' END AS road_condition,
    coalesce(resistance, 1) AS rolling_resistance,
    8 - 9 * cos(2 * pi() * (dayofyear(observed_at) - 15) / 365)
        + 4 * sin(2 * pi() * (hour(observed_at) - 9) / 24) AS normal_temp_c,
    air_temp_c - normal_temp_c AS temp_anomaly_c
FROM (
    SELECT region, observed_at, weather_condition, air_temp_c, consumption_factor, NULL AS place FROM weather_hours
    UNION ALL
    SELECT fields['region'], times['observed_at'], fields['weather_condition'],
        try_cast(fields['air_temp_c'] AS DOUBLE), try_cast(fields['consumption_factor'] AS DOUBLE), place
    FROM raw_records
    WHERE feed = 'weather_hourly.ndjson' AND fields['region'] <> '' AND times['observed_at'] IS NOT NULL
)
LEFT JOIN resistances USING (weather_condition)
QUALIFY row_number() OVER (PARTITION BY region, observed_at ORDER BY place DESC NULLS LAST) = 1
