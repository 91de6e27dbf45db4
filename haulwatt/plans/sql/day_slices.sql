-- uses: intervals
-- Valid intervals cut at midnight, with the seconds that each piece covers.
SELECT *, midnight::DATE AS report_date,
    date_diff('second', greatest(ts, midnight), least(next_ts, midnight + INTERVAL 1 DAY)) AS covered
FROM (SELECT *, unnest(generate_series(date_trunc('day', ts), next_ts, INTERVAL 1 DAY)) AS midnight FROM intervals)
WHERE is_valid AND covered > 0
