-- uses: messages
-- The leg under way at each message that has one.
SELECT event_id, dispatch_id
FROM messages JOIN legs ON legs.vehicle_id = messages.vehicle_id AND dispatched_at <= ts
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dispatched_at DESC, dispatch_id DESC) = 1
    AND (actual_arrival_at IS NULL OR actual_arrival_at > ts)
