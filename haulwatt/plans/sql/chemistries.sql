-- uses: keyed_entries
SELECT entry_name AS spec_chemistry,
    (entry ->> 'cycle_life')::INT AS cycle_life,
    (entry ->> 'degradation_rate')::DOUBLE AS degradation_rate,
    (entry ->> 'max_charge_rate_c')::DOUBLE AS max_charge_rate_c
FROM keyed_entries
WHERE file_name = 'battery_specs.json'
