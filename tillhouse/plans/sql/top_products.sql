-- uses: product_ranking
SELECT country_name AS country, product_no, product_name, total_sales, total_quantity, rank
FROM product_ranking
WHERE rank <= 5
