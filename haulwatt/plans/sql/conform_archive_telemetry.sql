-- uses: parsed_pings
SELECT * EXCLUDE (feed, place, enqueued_at, alerts),
    coalesce(array_to_string([alert.code FOR alert IN alerts], ','), '') AS alert_codes
FROM parsed_pings
WHERE feed <> 'hub'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY place) = 1
