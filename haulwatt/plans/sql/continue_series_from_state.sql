-- uses: intervals
-- Every run is described from the whole history up to its end, with no saved state.
WITH steps AS (
    SELECT *, (ts - INTERVAL 330 MINUTE)::DATE AS sent_on, (next_ts - INTERVAL 330 MINUTE)::DATE AS ends_on,
        row_number() OVER (PARTITION BY vehicle_id ORDER BY ts, event_id) AS place,
        place - row_number() OVER (PARTITION BY vehicle_id, route_id, is_driving ORDER BY ts, event_id) AS trip,
        place - row_number() OVER (PARTITION BY vehicle_id, charge_session_id ORDER BY ts, event_id) AS session
    FROM intervals
), seen AS (
    SELECT *, is_valid AND ends_on <= run_date AS counts, (ends_on <= run_date) IS NOT TRUE AS is_last
    FROM steps JOIN (SELECT DISTINCT sent_on AS run_date FROM steps) ON sent_on <= run_date
), runs AS (
    SELECT run_date, vehicle_id, true AS is_trip, first(event_id ORDER BY place) AS start_id,
        bool_or(is_last) AS is_open, NOT is_open AND max(ends_on) = run_date AS closes,
        sum(if(counts, km, 0)) AS run_km, sum(if(counts, kwh, 0)) AS run_kwh
    FROM seen
    WHERE is_driving
    GROUP BY run_date, vehicle_id, route_id, trip
    UNION ALL
    SELECT run_date, vehicle_id, false, first(event_id ORDER BY place), bool_or(is_last) AS is_open,
        NOT is_open AND max(ends_on) = run_date, 0, coalesce(sum(charge_power_kw * hours * taper) FILTER (counts), 0)
    FROM seen
    WHERE charge_session_id IS NOT NULL
    GROUP BY run_date, vehicle_id, charge_session_id, session
)
SELECT run_date, vehicle_id, max(ts) AS last_ts, count(*) FILTER (ends_on = run_date) AS interval_count,
    coalesce(sum(km) FILTER (is_valid AND ends_on = run_date), 0) AS distance_km,
    count(*) FILTER (closes AND is_trip) AS closed_trips,
    coalesce(sum(run_kwh) FILTER (closes AND is_trip), 0) AS closed_trip_kwh,
    count(*) FILTER (closes AND NOT is_trip) AS closed_sessions,
    coalesce(sum(run_kwh) FILTER (closes AND NOT is_trip), 0) AS closed_grid_kwh,
    max(start_id) FILTER (is_open AND is_trip) AS open_trip_event_id,
    max(run_km) FILTER (is_open AND is_trip) AS open_trip_km,
    max(start_id) FILTER (is_open AND NOT is_trip) AS open_session_event_id,
    max(run_kwh) FILTER (is_open AND NOT is_trip) AS open_grid_kwh
FROM (FROM seen UNION ALL BY NAME FROM runs)
GROUP BY run_date, vehicle_id
