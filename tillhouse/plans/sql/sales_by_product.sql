-- uses: country_lines, dim_products
SELECT country, product_no, product_name, sum(amount)::DOUBLE AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM country_lines
LEFT JOIN dim_products USING (product_no)
GROUP BY ALL
