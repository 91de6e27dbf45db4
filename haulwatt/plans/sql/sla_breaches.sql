-- uses: customer_terms, keyed_entries
SELECT months.*, target_pct, otif_pct < target_pct AS in_breach, sla_tier, penalty_rate
FROM (
    SELECT customer_id, date_trunc('month', dispatched_at)::DATE AS month_start, count(*) AS settled_count,
        count(*) FILTER (delivered_on_time) AS on_time_count, 100 * on_time_count / settled_count AS otif_pct
    FROM legs
    WHERE NOT is_deadhead AND customer_id IS NOT NULL AND delivered_on_time IS NOT NULL
    GROUP BY 1, 2
) AS months
LEFT JOIN customer_terms USING (customer_id)
LEFT JOIN (
    SELECT entry_name AS sla_tier, (entry ->> 'otif_target')::DOUBLE AS tier_target,
        (entry ->> 'penalty_rate')::DOUBLE AS penalty_rate
    FROM keyed_entries
    WHERE file_name = 'sla_tiers.json'
) ON tier_target <= target_pct
QUALIFY row_number() OVER (PARTITION BY customer_id, month_start ORDER BY tier_target DESC, sla_tier) = 1
