-- uses: numbered_customers
SELECT (row_no + 9) // 10 AS page, * FROM numbered_customers
