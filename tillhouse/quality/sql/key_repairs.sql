-- uses: orphan_keys, dim_customers, dim_products
WITH known (dimension, known_key) AS (
    SELECT 'customer', customer_no FROM dim_customers
    UNION ALL
    SELECT 'product', product_no FROM dim_products
),
bare AS (
    SELECT
        key,
        regexp_replace(
            translate(trim(key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^0+|\.0$', '', 'g'
        ) AS bare_key
    FROM (SELECT known_key AS key FROM known UNION SELECT missing_key FROM orphan_keys)
)
SELECT orphan_keys.dimension, missing_key, min(known_key) AS repaired_key, line_count, total_sales
FROM orphan_keys
JOIN bare AS wrong ON wrong.key = missing_key AND wrong.bare_key <> ''
JOIN bare AS meant USING (bare_key)
JOIN known ON known.dimension = orphan_keys.dimension AND known_key = meant.key
GROUP BY ALL
HAVING count(*) = 1
