WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_number, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, text, true FROM benchmark
    )
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (
        SELECT text_number, item_id, is_item, least(len(words), 13) AS longest, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM texts
    )
), windows AS (
    SELECT DISTINCT item_id, longest AS width, array_to_string(run, ' ') AS passage
    FROM runs
    WHERE is_item AND len(run) = longest
), passages AS (
    SELECT text_number, place, array_to_string(run[:width], ' ') AS passage
    FROM runs, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT text_number, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT text_number, item_id, unnest(range(place, place + width)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM texts LEFT JOIN hits USING (text_number)
WHERE NOT is_item
