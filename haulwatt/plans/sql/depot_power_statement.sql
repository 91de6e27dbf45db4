-- uses: intervals, message_depots, grid_rates
-- Charging is cut into minutes, each of which lies in one hour of every clock.
WITH tariffs AS (
    FROM grid_rates WHERE file_name = 'tariffs.json' AND is_current
), minutes AS (
    SELECT time_zone, coalesce(depot_id, 'unknown') AS depot_id, coalesce(price_zone, 'unknown') AS zone, opens,
        timezone(time_zone, opens) AS shown,
        charge_power_kw * taper
            * date_diff('second', greatest(ts, opens), least(next_ts, opens + INTERVAL 1 MINUTE)) / 3600 AS drawn
    FROM (
        SELECT *, unnest(range(date_trunc('minute', ts), next_ts, INTERVAL 1 MINUTE)) AS opens
        FROM intervals LEFT JOIN message_depots USING (event_id)
        WHERE is_valid AND is_charging AND seconds > 0 AND charge_power_kw > 0
    ), (VALUES ('Europe/Stockholm'), ('Asia/Kolkata')) AS zones (time_zone)
), hours AS (
    SELECT time_zone, depot_id, shown::DATE AS local_date, sum(drawn) AS kwh,
        sum(drawn) FILTER (isodow(shown) <= 5 AND hour(shown) BETWEEN 8 AND 19) AS peak,
        sum(drawn) FILTER (by_zone.price IS NULL) AS unpriced, sum(drawn * by_zone.price) AS cost,
        sum(drawn * by_utc.price) AS utc_cost
    FROM minutes
    LEFT JOIN tariffs AS by_zone ON by_zone.price_zone = zone AND by_zone.hour_of_day = hour(shown)
        AND by_zone.day_type = if(isodow(shown) > 5, 'weekend', 'weekday')
    LEFT JOIN tariffs AS by_utc ON by_utc.price_zone = zone AND by_utc.hour_of_day = hour(opens)
        AND by_utc.day_type = if(isodow(opens) > 5, 'weekend', 'weekday')
    GROUP BY 1, 2, 3, opens - to_minutes(minute(shown))
)
SELECT time_zone, depot_id, local_date,
    (epoch(timezone(time_zone, (local_date + 1)::TIMESTAMP)) - epoch(timezone(time_zone, local_date::TIMESTAMP))) / 3600
        AS day_hours,
    sum(kwh) AS grid_kwh, coalesce(sum(peak), 0) AS peak_kwh, coalesce(sum(unpriced), 0) AS unpriced_kwh,
    coalesce(sum(cost), 0) AS cost_sek, coalesce(sum(utc_cost), 0) AS utc_cost_sek, max(kwh) AS max_hour_kwh
FROM hours
GROUP BY 1, 2, 3
