-- One row per distinct message, with what the vehicle was doing.
SELECT DISTINCT *,
    route_id IS NOT NULL AND NOT is_charging AS is_driving,
    CASE WHEN is_charging THEN 'charging'
         WHEN route_id IS NOT NULL THEN 'en_route'
         WHEN trigger_type IS NULL THEN 'unknown'
         ELSE 'idle' END AS operating_state,
    CASE WHEN soc_pct > 80 THEN 0.35 ELSE 1 END::DOUBLE AS taper
FROM telemetry
