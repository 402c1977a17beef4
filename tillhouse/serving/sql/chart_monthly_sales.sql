-- uses: numbered_monthly_sales
SELECT row_no, month, total_sales FROM numbered_monthly_sales WHERE row_no <= 50
