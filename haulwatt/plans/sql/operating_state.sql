-- uses: messages
SELECT event_id, vehicle_id, ts, operating_state,
    if(is_parked, 0, speed_kmh) AS speed_kmh, if(is_parked, NULL, shipment_id) AS shipment_id,
    if(is_parked, NULL, customer_id) AS customer_id, if(is_parked, NULL, driver_id) AS driver_id
FROM (SELECT *, operating_state IN ('charging', 'idle') AS is_parked FROM messages)
