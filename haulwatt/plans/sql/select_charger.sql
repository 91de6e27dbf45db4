-- uses: packs
SELECT vehicle_id, depot_id, least(max_charger_power_kw, battery_capacity_kwh * max_charge_rate_c) AS limit_kw,
    entry_name AS charger_name, (entry ->> 'power_kw')::INT AS power_kw,
    power_kw >= 100 AS is_fast, power_kw > limit_kw AS is_fallback
FROM packs, depots, keyed_entries
WHERE file_name = 'charger_types.json'
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, depot_id ORDER BY is_fallback, if(is_fallback, power_kw, -power_kw), charger_name
) = 1
