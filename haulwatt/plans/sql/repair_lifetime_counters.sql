-- uses: messages
WITH flagged AS (
    SELECT event_id, vehicle_id, ts, cumulative_distance_km AS km, cumulative_energy_kwh AS kwh,
        coalesce(ingested_by <> lag(ingested_by) OVER series
            OR lag(km) OVER series - km > 10 OR lag(kwh) OVER series - kwh > 10, true) AS starts
    FROM messages
    WHERE isfinite(km) AND isfinite(kwh)
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY ts, event_id)
), held AS (
    SELECT *, max(km) OVER run AS top_km, max(kwh) OVER run AS top_kwh,
        top_km - if(meter_run = 1, 0, first(km) OVER run) AS gain_km,
        top_kwh - if(meter_run = 1, 0, first(kwh) OVER run) AS gain_kwh
    FROM (
        SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY vehicle_id ORDER BY ts, event_id))::INT AS meter_run
        FROM flagged
    )
    WINDOW run AS (PARTITION BY vehicle_id, meter_run ORDER BY ts, event_id)
), bases AS (
    SELECT vehicle_id, meter_run, coalesce(sum(max(gain_km)) OVER earlier, 0) AS base_km,
        coalesce(sum(max(gain_kwh)) OVER earlier, 0) AS base_kwh
    FROM held
    GROUP BY vehicle_id, meter_run
    WINDOW earlier AS (PARTITION BY vehicle_id ORDER BY meter_run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT event_id, vehicle_id, ts, meter_run, km < top_km OR kwh < top_kwh AS is_dip, base_km + gain_km AS repaired_km,
    base_kwh + gain_kwh AS repaired_kwh
FROM held JOIN bases USING (vehicle_id, meter_run)
