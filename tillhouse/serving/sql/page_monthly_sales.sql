-- uses: numbered_monthly_sales
SELECT ((row_no + 9) // 10)::INTEGER AS page, * FROM numbered_monthly_sales WHERE row_no <= 20
