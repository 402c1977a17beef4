-- uses: sale_lines
SELECT
    customer_no, count(DISTINCT transaction_no) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales
FROM sale_lines
GROUP BY customer_no
