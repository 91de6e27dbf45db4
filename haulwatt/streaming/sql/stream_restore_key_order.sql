SELECT message_key, row_number() OVER sent AS key_position, kind, record_id, event_at, arrived_at,
    lag(record_id) OVER sent AS previous_record_id, max(arrived_at) OVER sent AS released_at,
    released_at > arrived_at AS was_held
FROM (
    SELECT vehicle_id AS message_key, 'telemetry' AS kind, event_id AS record_id, ts AS event_at,
        received_at AS arrived_at
    FROM telemetry
    UNION SELECT vehicle_id, 'rollup', report_date::VARCHAR, report_date, report_date FROM vehicle_days
    UNION SELECT vehicle_id, 'shipment', dispatch_id || ':' || change_seq, changed_at, received_at FROM leg_changes
)
WINDOW sent AS (PARTITION BY message_key ORDER BY event_at, kind, record_id)
