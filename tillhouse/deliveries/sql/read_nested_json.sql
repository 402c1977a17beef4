-- DuckDB also accepts NaN and trailing commas, so this holds only for files without them.
SELECT
    file_name, line_no, record IS NULL AS corrupt,
    record ->> '$.recordid' AS recordid,
    record ->> '$.fields.id' AS id,
    record ->> '$.fields.premise_name' AS premise_name,
    record ->> '$.fields.premise_city' AS premise_city,
    record ->> '$.fields.closing_date' AS closing_date,
    record ->> '$.fields.type_description' AS type_description,
    try_cast(record ->> '$.fields.geolocation[0]' AS DOUBLE) AS latitude,
    try_cast(record ->> '$.fields.geolocation[1]' AS DOUBLE) AS longitude
FROM (
    SELECT *, CASE WHEN regexp_matches(line_text, '^\s*\{') THEN try_cast(line_text AS JSON) END AS record
    FROM source_lines
    WHERE source_name = 'registry' AND regexp_matches(line_text, '[^ \t]')
)
