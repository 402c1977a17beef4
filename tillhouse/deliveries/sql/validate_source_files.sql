-- uses: split_lines
WITH layouts (source_name, declared) AS (
    VALUES
        ('transactions', ['transactionno', 'date', 'productno', 'customerno', 'quantity', 'price']),
        ('products', ['productno', 'productname']),
        ('customers', ['customerno', 'firstname', 'lastname', 'email', 'countryid']),
        ('countries', ['countryid', 'countryname'])
),
judged AS (
    SELECT
        source_name, file_name, line_no,
        [translate(f, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR f IN header]
            IS NOT DISTINCT FROM declared AS header_ok,
        is_header,
        line_text = '' AS is_empty,
        coalesce(len(fields) = len(header), false) AS well_formed
    FROM split_lines
    JOIN layouts USING (source_name)
)
SELECT
    source_name, file_name, header_ok,
    count(*) FILTER (NOT is_header AND NOT is_empty AND header_ok AND well_formed) AS good_lines,
    count(*) FILTER (NOT is_header AND NOT is_empty AND NOT (header_ok AND well_formed)) AS bad_lines,
    count(*) FILTER (NOT is_header AND is_empty) AS empty_lines,
    min(line_no) FILTER (NOT is_header AND NOT is_empty AND NOT (header_ok AND well_formed)) AS first_bad_line
FROM judged
GROUP BY ALL
