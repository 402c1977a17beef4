-- uses: dim_countries, dim_customers, dim_products, sale_lines, product_ranking
SELECT 'dim_countries' AS table_name, count(*) AS row_count, NULL::BIGINT AS total_quantity, NULL::DOUBLE AS total_sales
FROM dim_countries
UNION ALL
SELECT 'dim_customers', count(*), NULL, NULL FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), NULL, NULL FROM dim_products
UNION ALL
SELECT 'fact_transactions', count(*), coalesce(sum(quantity), 0)::BIGINT, coalesce(sum(amount), 0)::DOUBLE
FROM sale_lines
UNION ALL
SELECT 'product_ranking', count(*), coalesce(sum(total_quantity), 0)::BIGINT, coalesce(sum(total_sales), 0)
FROM product_ranking
