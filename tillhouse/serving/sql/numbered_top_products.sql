-- uses: top_products
SELECT row_number() OVER (ORDER BY rank, country NULLS LAST, product_no) AS row_no, *
FROM top_products
