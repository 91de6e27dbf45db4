-- uses: leg_pairs
SELECT origin_depot_id AS depot_id, vehicle_type, count(*) AS stop_count,
    sum(standing)::BIGINT AS standing_seconds, avg(standing) AS mean_standing_seconds,
    count(*) - count(turnaround) AS rest_count,
    avg(turnaround) AS mean_turnaround_seconds, min(turnaround) AS shortest_turnaround_seconds,
    count(*) FILTER (is_deadhead) / count(*) AS left_empty_share
FROM (
    SELECT *, date_diff('second', previous_arrival_at, dispatched_at) AS standing,
        CASE WHEN standing < 6 * 3600 THEN standing END AS turnaround
    FROM leg_pairs
)
WHERE previous_depot_id = origin_depot_id AND previous_arrival_at <= dispatched_at
GROUP BY 1, 2
