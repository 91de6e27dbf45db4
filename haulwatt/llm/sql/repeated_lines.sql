WITH lines AS (
    SELECT text_number, doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_number
    FROM (
        SELECT row_number() OVER () AS text_number, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
        FROM documents
    )
), judged AS (
    SELECT *,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key,
        length(line_key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS is_dropped
    FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_number) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY text_number, doc_id
