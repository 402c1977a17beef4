-- uses: numbered_top_products
SELECT ((row_no + 9) // 10)::INTEGER AS page, * FROM numbered_top_products WHERE row_no <= 20
