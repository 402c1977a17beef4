-- uses: split_lines
SELECT
    source_name, file_name, line_no, field_no::INTEGER AS field_no,
    coalesce(nullif(header[field_no + 1], ''), '_c' || field_no) AS column_name,
    nullif(fields[field_no + 1], '') AS field_value
FROM (
    SELECT *, unnest(range(len(fields))) AS field_no
    FROM split_lines
    WHERE NOT is_header AND line_text <> '' AND len(fields) = len(header)
)
