WITH lines AS (
    SELECT
        *,
        count(DISTINCT content) OVER (PARTITION BY source, line) AS pages,
        count(DISTINCT content) OVER (PARTITION BY source) AS host_pages,
        regexp_matches(line, '[^\x20\x09-\x0D]') AND pages >= 3 AND pages / host_pages > 0.02
            AS is_boilerplate
    FROM $document_lines
)
SELECT
    doc_id,
    CASE WHEN documents.text IS NOT NULL THEN
        coalesce(string_agg(line, chr(10) ORDER BY line_number) FILTER (NOT is_boilerplate), '')
    END AS text,
    count(documents.text) AS n_lines,
    count(*) FILTER (is_boilerplate) AS n_dropped_lines
FROM documents
JOIN lines USING (doc_id)
GROUP BY doc_id, documents.text
