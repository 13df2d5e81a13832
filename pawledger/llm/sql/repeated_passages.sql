WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS wording
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place, word, is_whole AND count(*) OVER (PARTITION BY wording) > 1 AS starts_repeat FROM windows
),
verdicts AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (WHERE is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN verdicts USING (doc_id)
GROUP BY doc_id
