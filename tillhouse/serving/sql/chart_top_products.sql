-- uses: numbered_top_products
SELECT row_no, product_name, total_sales FROM numbered_top_products WHERE row_no <= 20
