SELECT source_name, separator, count(DISTINCT file_name) AS file_count, count(line_no) AS line_count
FROM (
    VALUES ('transactions', ','), ('products', ','), ('customers', ';'), ('countries', ';')
) AS manifest (source_name, separator)
LEFT JOIN source_lines USING (source_name)
GROUP BY source_name, separator
