-- uses: last_changes
SELECT customer_id, count(*) AS leg_count, count(*) FILTER (actual_arrival_at IS NULL) AS open_count,
    count(*) FILTER (actual_arrival_at IS NULL AND promised_arrival_at < (SELECT max(changed_at) FROM leg_changes))
        AS overdue_count,
    count(delivered_on_time) AS settled_count, count(*) FILTER (delivered_on_time) AS on_time_count,
    on_time_count / nullif(settled_count, 0) AS otif_ratio
FROM last_changes
WHERE customer_id IS NOT NULL
GROUP BY customer_id
