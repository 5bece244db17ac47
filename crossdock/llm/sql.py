"""What queries return, stated in DuckDB's SQL over the same tables. The tests compare the two."""

REPEATED_WORD_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM texts
), runs AS (
    SELECT *, if(place + 34 <= size, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT doc_id, place, word, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM runs
), covered AS (
    SELECT *, bool_or(repeats) OVER behind AS removed
    FROM starts
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
