SELECT dispatch_id, 'DISPATCHED' AS change_type, 1::BIGINT AS change_seq, dispatched_at AS changed_at,
    'shipment' AS message_type,
    * EXCLUDE (dispatch_id) REPLACE (NULL::TIMESTAMPTZ AS actual_arrival_at, NULL::BOOLEAN AS delivered_on_time)
FROM legs
UNION ALL
SELECT dispatch_id, 'ARRIVED', 2, actual_arrival_at, 'shipment', * EXCLUDE (dispatch_id)
FROM legs
WHERE actual_arrival_at IS NOT NULL
