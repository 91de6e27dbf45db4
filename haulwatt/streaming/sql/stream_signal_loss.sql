-- uses: messages
-- A contact is over once ten whole minutes of the hub's clock have passed without a message.
WITH gaps AS (
    SELECT *, date_diff('minute', lag(received_at) OVER (PARTITION BY vehicle_id ORDER BY received_at), received_at)
        AS gap
    FROM messages
), contacts AS (
    SELECT *, count(*) FILTER (gap > 10) OVER (PARTITION BY vehicle_id ORDER BY received_at) AS contact FROM gaps
)
SELECT vehicle_id, max(received_at) OVER heard AS last_heard_at, ts, event_id, operating_state, latitude, longitude,
    soc_pct
FROM contacts
WINDOW heard AS (PARTITION BY vehicle_id, contact)
QUALIFY row_number() OVER (heard ORDER BY least(ts, received_at) DESC, ts DESC, event_id DESC) = 1
    AND operating_state IN ('en_route', 'charging')
    AND date_diff('minute', last_heard_at, (SELECT max(received_at) FROM telemetry)) > 10
