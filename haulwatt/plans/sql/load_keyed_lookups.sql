-- uses: keyed_entries
SELECT file_name, root_key, entry_name, member.key AS attribute_name,
    CASE WHEN member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN member.value::DOUBLE END AS number_value,
    CASE WHEN member.type = 'ARRAY' THEN array_to_string(json_transform(member.value, '["VARCHAR"]'), ',')
         WHEN number_value IS NULL THEN member.value ->> '$' END AS text_value
FROM keyed_entries, json_each(entry) AS member
WHERE json_type(entry) = 'OBJECT' AND member.type <> 'NULL'
