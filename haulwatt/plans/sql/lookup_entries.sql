-- uses: lookup_documents
-- The objects of every JSON array file.
SELECT file_name, element.key::INT AS place, json_transform(element.value, '"MAP(VARCHAR, VARCHAR)"') AS fields
FROM (FROM lookup_documents WHERE json_type(document) = 'ARRAY'), json_each(document) AS element
WHERE element.type = 'OBJECT'
