-- uses: intervals, message_depots, grid_rates
WITH slices AS (
    SELECT vehicle_id, hour_start, coalesce(price_zone, 'unknown') AS price_zone,
        if(isodow(hour_start) > 5, 'weekend', 'weekday') AS day_type,
        CASE WHEN isodow(hour_start) > 5 THEN 'weekend' WHEN hour(hour_start) BETWEEN 8 AND 19 THEN 'peak'
             ELSE 'off_peak' END AS tariff_band,
        sum(charge_power_kw * taper
            * date_diff('second', greatest(ts, hour_start), least(next_ts, hour_start + INTERVAL 1 HOUR)) / 3600)
                AS grid_kwh
    FROM (
        SELECT *, unnest(range(date_trunc('hour', ts), next_ts, INTERVAL 1 HOUR)) AS hour_start
        FROM intervals LEFT JOIN message_depots USING (event_id)
        WHERE is_valid AND is_charging AND seconds > 0 AND charge_power_kw > 0
    )
    GROUP BY 1, 2, 3
)
SELECT slices.*, tariff.price AS price_sek_per_kwh, carbon.intensity AS gco2_per_kwh
FROM slices
LEFT JOIN grid_rates AS tariff ON tariff.file_name = 'tariffs.json' AND tariff.is_current
    AND tariff.price_zone = slices.price_zone AND tariff.hour_of_day = hour(hour_start)
        AND tariff.day_type = slices.day_type
LEFT JOIN grid_rates AS carbon ON carbon.file_name = 'grid_carbon_intensity.json' AND carbon.is_current
    AND carbon.price_zone = slices.price_zone AND carbon.hour_of_day = hour(hour_start)
