-- uses: sale_lines
SELECT transaction_no, sale_date, product_no, customer_no, quantity, price, 2024 AS year, 1 AS month, 15 AS day
FROM sale_lines
