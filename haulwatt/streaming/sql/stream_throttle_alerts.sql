-- uses: fault_reports
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, code ORDER BY ts) AS place FROM fault_reports
), passed (vehicle_id, code, ts, place, suppressed_before) AS (
    SELECT *, 0::BIGINT FROM numbered WHERE place = 1
    UNION ALL
    SELECT vehicle_id, code, min(later.ts), min(later.place), min(later.place) - passed.place - 1
    FROM passed JOIN numbered AS later USING (vehicle_id, code)
    WHERE later.ts >= passed.ts + INTERVAL 900 SECOND
    GROUP BY vehicle_id, code, passed.place
)
SELECT * EXCLUDE (place) FROM passed
