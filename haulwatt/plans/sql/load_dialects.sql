-- uses: lookup_documents
SELECT file_name, maker.key AS oem,
    maker.value ->> '$.telemetry_fields.soc' AS soc_key,
    maker.value ->> '$.telemetry_fields.speed' AS speed_key,
    maker.value ->> '$.telemetry_fields.energy' AS energy_key,
    coalesce(maker.value ->> '$.energy_type', maker.value ->> '$.telemetry_fields.energy_type') AS energy_type,
    maker.value ->> '$.units.soc' AS soc_unit,
    maker.value ->> '$.units.speed' AS speed_unit,
    maker.value ->> '$.units.energy' AS energy_unit,
    array_to_string(json_transform(maker.value -> '$.models', '["VARCHAR"]'), ',') AS models
FROM lookup_documents,
    json_each(CASE WHEN json_type(document) = 'ARRAY' THEN document -> '$[0]' ELSE document END) AS maker
WHERE file_name IN ('oem_config.json', 'oem_config_legacy.json')
