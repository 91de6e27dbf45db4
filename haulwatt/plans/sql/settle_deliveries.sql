SELECT dispatch_id, customer_id,
    CASE WHEN actual_arrival_at IS NULL THEN 'open' WHEN promised_arrival_at IS NULL THEN 'no_promise'
         WHEN actual_arrival_at <= promised_arrival_at THEN 'on_time' ELSE 'late' END AS status,
    date_diff('second', promised_arrival_at, actual_arrival_at) AS delay_seconds,
    date_diff('second', dispatched_at, actual_arrival_at) AS transit_seconds,
    delivered_on_time IS NOT DISTINCT FROM CASE status WHEN 'on_time' THEN true WHEN 'late' THEN false END
        AS label_agrees
FROM legs
