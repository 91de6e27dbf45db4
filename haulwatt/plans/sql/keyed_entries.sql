-- uses: lookup_documents
-- The named entries of the files laid out as {root: {name: {...}}}.
SELECT file_name, root.key AS root_key, named.key AS entry_name, named.value AS entry
FROM lookup_documents, json_each(document) AS root, json_each(root.value) AS named
WHERE file_name IN ('battery_specs.json', 'charger_types.json', 'vehicle_types.json', 'weather_mapping.json',
                    'sla_tiers.json')
    AND json_type(document) = 'OBJECT' AND root.type = 'OBJECT'
