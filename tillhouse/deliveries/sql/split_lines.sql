-- Every CSV line with its fields and those of its file's header; null where the quoting is broken.
WITH marked AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY source_name, file_name) AS is_header,
        CASE WHEN source_name IN ('transactions', 'products') THEN ',' ELSE ';' END AS separator
    FROM source_lines
    WHERE source_name IN ('transactions', 'products', 'customers', 'countries')
),
closed AS (
    SELECT
        *,
        CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END || separator AS body,
        '("(?:[^"]|"")*"|[^"' || separator || ']*)' || separator AS field
    FROM marked
),
split AS (
    SELECT
        source_name, file_name, line_no, line_text, is_header,
        CASE WHEN regexp_full_match(body, '(?:' || field || ')+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(body, field, 1)
        ] END AS fields
    FROM closed
)
SELECT split.*, header
FROM split
JOIN (SELECT source_name, file_name, fields AS header FROM split WHERE is_header) USING (source_name, file_name)
