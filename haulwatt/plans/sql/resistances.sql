-- uses: keyed_entries
SELECT entry_name AS weather_condition, (entry ->> 'rolling_resistance')::DOUBLE AS resistance
FROM keyed_entries
WHERE file_name = 'weather_mapping.json'
