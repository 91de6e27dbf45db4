-- uses: messages
SELECT event_id, vehicle_id, oem, ts,
    coalesce(soc_pct IN (0, 100), false) AS soc_pegged,
    cargo_weight_kg IS NULL AS cargo_missing,
    latitude = 0 AND longitude = 0 AS position_zero
FROM messages
WHERE soc_pegged OR cargo_missing OR position_zero
