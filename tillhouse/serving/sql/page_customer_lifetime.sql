-- uses: numbered_customers
SELECT ((row_no + 9) // 10)::INTEGER AS page, * FROM numbered_customers WHERE row_no <= 20
