-- uses: charge_sessions, message_depots
WITH stays AS (
    SELECT depot_id, started_at, ended_at
    FROM charge_sessions JOIN message_depots ON event_id = start_event_id
    WHERE ended_at > started_at
), moments AS (
    SELECT depot_id, moment,
        date_diff('second', moment, lead(moment) OVER (PARTITION BY depot_id ORDER BY moment)) AS lasts,
        (SELECT count(*) FROM stays WHERE stays.depot_id = plugs.depot_id AND started_at <= moment
            AND moment < ended_at)
            AS in_use
    FROM (SELECT DISTINCT depot_id, unnest([started_at, ended_at]) AS moment FROM stays) AS plugs
)
SELECT depot_id, charger_count,
    (SELECT count(*) FROM stays WHERE stays.depot_id = depots.depot_id) AS session_count,
    (SELECT coalesce(sum(date_diff('second', started_at, ended_at)), 0)::BIGINT FROM stays
     WHERE stays.depot_id = depots.depot_id) AS occupied_seconds,
    coalesce(max(in_use), 0) AS peak_sessions,
    first(moment ORDER BY in_use DESC, moment) AS first_peak_at,
    coalesce(sum(lasts) FILTER (in_use > charger_count), 0)::BIGINT AS over_capacity_seconds
FROM depots LEFT JOIN moments USING (depot_id)
GROUP BY depots.depot_id, charger_count
