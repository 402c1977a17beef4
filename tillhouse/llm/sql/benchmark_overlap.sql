-- uses: lowered_documents
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM lowered_documents
),
items AS (
    SELECT
        item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS w,
        least(len(w), 10) AS width
    FROM benchmark
    WHERE len(w) > 0
),
wanted AS (
    SELECT item_id, unnest([w[i + 1:i + width] FOR i IN range(len(w) - width + 1)]) AS passage FROM items
),
offered AS (
    SELECT
        doc_id, width,
        unnest(range(len(w) - width + 1)) AS start,
        unnest([w[i + 1:i + width] FOR i IN range(len(w) - width + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM offered
    JOIN wanted USING (passage)
)
SELECT
    doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM worded)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
