SELECT
    doc_id,
    source,
    md5(coalesce(text, '')) || (text IS NULL) AS content,
    unnest(string_split(coalesce(text, ''), chr(10))) AS line,
    generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_number
FROM documents
