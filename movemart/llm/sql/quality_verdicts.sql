WITH texts AS (
    SELECT
        doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, list(word) OVER following_eight AS phrase
    FROM words
    WINDOW following_eight AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    )
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (
        SELECT * FROM windows
        WHERE len(phrase) = 8
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), range(8) AS steps (step)
    GROUP BY doc_id
),
lines AS (
    SELECT
        *,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_replace(lower(line), '[^\p{L}\p{M}]+', '', 'g') AS letters,
        count(DISTINCT content) OVER (PARTITION BY source, letters) AS holders,
        letters != '' AND holders > 5 AS is_removed
    FROM $document_lines
),
line_counts AS (
    SELECT
        doc_id,
        count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0)
            AS n_dup_lines,
        count(*) FILTER (is_removed) AS n_removed_lines,
        coalesce(sum(line_words) FILTER (is_removed), 0)::BIGINT AS n_removed_words
    FROM lines
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= 20 AND 2 * n_removed_words <= n_words AS kept,
    n_removed_lines,
    n_removed_words
FROM texts
JOIN line_counts USING (doc_id)
LEFT JOIN repeats USING (doc_id)
