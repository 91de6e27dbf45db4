-- uses: parsed_pings
SELECT event_id, vehicle_id, vehicle_type, ts, ingested_by, soc_pct, cumulative_energy_kwh, cumulative_distance_km,
    loaded_from, count(*) OVER (PARTITION BY event_id) AS copy_count
FROM (
    SELECT * EXCLUDE (alerts), 'stored' AS loaded_from FROM telemetry
    UNION ALL BY NAME
    SELECT * EXCLUDE (alerts), if(feed = 'hub', 'hub', 'file') AS loaded_from FROM parsed_pings
)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingested_by IS DISTINCT FROM 'batch_archive', list_position(['stored', 'file', 'hub'], loaded_from), place
) = 1
