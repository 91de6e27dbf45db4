-- uses: messages
SELECT event_id, derived_trigger, vehicle_id, ts,
    CASE derived_trigger WHEN 'DRIVER_LOGIN' THEN driver_id WHEN 'DRIVER_LOGOUT' THEN earlier_driver_id END AS driver_id
FROM (
    SELECT *, unnest([
        if(is_driving > was_driving, 'IGNITION_ON', NULL),
        if(is_driving < was_driving, 'IGNITION_OFF', NULL),
        if(is_driving > was_driving AND vehicle_type = 'human_driven', 'DRIVER_LOGIN', NULL),
        if(is_driving < was_driving AND vehicle_type = 'human_driven', 'DRIVER_LOGOUT', NULL),
        if(is_charging > was_charging, 'CHARGING_STARTED', NULL),
        if(is_charging < was_charging, 'CHARGING_STOPPED', NULL)
    ]) AS derived_trigger
    FROM (
        SELECT *, lag(is_driving) OVER series AS was_driving, lag(is_charging) OVER series AS was_charging,
            lag(driver_id) OVER series AS earlier_driver_id
        FROM messages
        WHERE trigger_type = 'TIMER'
        WINDOW series AS (PARTITION BY vehicle_id ORDER BY ts, event_id)
    )
)
WHERE derived_trigger IS NOT NULL
