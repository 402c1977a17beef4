-- The distinct products of each order, with the orders numbered.
-- uses: sale_lines
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_no, transaction_no) AS basket, product_no
FROM sale_lines
