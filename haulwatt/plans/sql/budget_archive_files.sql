SELECT file_name, budget_bytes,
    count(*) FILTER (ends_at <= budget_bytes) AS kept_lines,
    coalesce(max(ends_at) FILTER (ends_at <= budget_bytes), 0)::BIGINT AS kept_bytes,
    count(*) FILTER (ends_at > budget_bytes) AS dropped_lines,
    max(line_id) FILTER (ends_at <= budget_bytes) AS last_line_id
FROM (
    SELECT *, sum(strlen(line_text) + 1) OVER (PARTITION BY file_name ORDER BY line_id) AS ends_at,
        unnest([23500000, 30000]::BIGINT[]) AS budget_bytes
    FROM archive_lines
)
GROUP BY file_name, budget_bytes
