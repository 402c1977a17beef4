-- uses: country_lines, dim_customers, dim_products, dim_countries
WITH orphans (dimension, missing_key, delivered, amount) AS (
    SELECT 'customer', customer_no, customer_no IN (SELECT customer_no FROM raw_customers), amount
    FROM country_lines ANTI JOIN dim_customers USING (customer_no)
    UNION ALL
    SELECT 'product', product_no, product_no IN (SELECT product_no FROM raw_products), amount
    FROM country_lines ANTI JOIN dim_products USING (product_no)
    UNION ALL
    SELECT 'country', country_id::VARCHAR, country_id IN (SELECT country_id FROM raw_countries), amount
    FROM country_lines
    WHERE country_id IS NOT NULL AND country IS NULL
)
SELECT
    dimension, missing_key, CASE WHEN delivered THEN 'incomplete' ELSE 'absent' END AS cause,
    count(*) AS line_count, sum(amount)::DOUBLE AS total_sales
FROM orphans
GROUP BY ALL
