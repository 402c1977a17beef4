-- uses: read_delimited
SELECT
    source_name, file_name, field_no, column_name,
    CASE
        WHEN count(field_value) = 0 THEN 'string'
        WHEN count(try_cast(field_value AS INTEGER)) FILTER (is_whole) = count(field_value) THEN 'int'
        WHEN count(try_cast(field_value AS BIGINT)) FILTER (is_whole) = count(field_value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(field_value) AS value_count,
    count(*) - count(field_value) AS null_count,
    inferred_type <> 'string' AND bool_or(regexp_matches(field_value, '^0[0-9]')) AS loses_zeros
FROM (SELECT *, regexp_full_match(field_value, '[+-]?[0-9]+') AS is_whole FROM read_delimited)
GROUP BY source_name, file_name, field_no, column_name
