-- uses: numbered_customers
SELECT row_no, customer_no, total_sales FROM numbered_customers WHERE row_no <= 20
