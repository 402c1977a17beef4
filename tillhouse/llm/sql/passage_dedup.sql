WITH words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place, len(w) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents)
),
windowed AS (
    SELECT *, md5(string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
compared AS (
    SELECT *, place + 50 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windowed
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM compared
)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
