-- uses: intervals
SELECT *, 0.94 * grid_kwh AS pack_kwh
FROM (
    SELECT first(event_id ORDER BY place) AS start_event_id, vehicle_id, charge_session_id,
        min(ts) AS started_at, max(coalesce(next_ts, ts)) AS ended_at, bool_or(next_ts IS NULL) AS is_open,
        first(soc_pct ORDER BY place) AS start_soc_pct,
        last(if(next_ts IS NULL, soc_pct, next_soc_pct) ORDER BY place) AS end_soc_pct,
        first(charge_power_kw ORDER BY place) AS charge_power_kw,
        coalesce(first(charge_power_kw ORDER BY place) >= 100, false) AS is_fast,
        coalesce(sum(charge_power_kw * hours * taper) FILTER (is_valid), 0) AS grid_kwh
    FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts, event_id) AS place,
            place - row_number() OVER (PARTITION BY vehicle_id, charge_session_id ORDER BY ts, event_id) AS run
        FROM intervals
    )
    WHERE charge_session_id IS NOT NULL
    GROUP BY vehicle_id, charge_session_id, run
)
