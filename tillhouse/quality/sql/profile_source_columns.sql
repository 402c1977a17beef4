WITH cells AS (
    SELECT 'raw_transactions' AS table_name, *
    FROM (SELECT * EXCLUDE (delivery_date) FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', * FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_countries', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_countries) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
frequencies AS (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
profiled AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('raw_transactions', 'raw_customers', 'raw_products', 'raw_countries')
        AND column_name <> 'delivery_date'
)
SELECT
    table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(sum(n) FILTER (cell LIKE ' %' OR cell LIKE '% '), 0)::BIGINT AS padded_count,
    min(length(cell))::INTEGER AS min_length,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM profiled
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name
