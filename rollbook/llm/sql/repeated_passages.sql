WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 13 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), marked AS (
    SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM marked
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id
