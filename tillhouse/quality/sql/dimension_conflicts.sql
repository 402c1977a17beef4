WITH versions (dimension, key_value, complete, copies) AS (
    SELECT 'customer', customer_no, email IS NOT NULL, count(*)
    FROM raw_customers GROUP BY customer_no, first_name, last_name, email, country_id
    UNION ALL
    SELECT 'product', product_no, product_name IS NOT NULL, count(*)
    FROM raw_products GROUP BY product_no, product_name
    UNION ALL
    SELECT 'country', country_id::VARCHAR, country_name IS NOT NULL, count(*)
    FROM raw_countries GROUP BY country_id, country_name
)
SELECT
    dimension, key_value, sum(copies)::BIGINT AS row_count, count(*) AS versions,
    count(*) FILTER (complete) AS complete_versions, complete_versions >= 2 AS conflict
FROM versions
WHERE key_value IS NOT NULL
GROUP BY dimension, key_value
HAVING row_count >= 2
