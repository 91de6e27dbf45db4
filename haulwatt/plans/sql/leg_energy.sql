-- uses: intervals, message_legs
SELECT dispatch_id, vehicle_id, customer_id, planned_distance_km, count(km) AS interval_count,
    sum(km) AS measured_km, sum(kwh) AS measured_kwh, sum(kwh) / nullif(sum(km), 0) AS kwh_per_km
FROM legs
LEFT JOIN (SELECT dispatch_id, km, kwh FROM intervals JOIN message_legs USING (event_id) WHERE is_valid)
    USING (dispatch_id)
GROUP BY ALL
