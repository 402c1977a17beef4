-- uses: sale_lines
SELECT
    transaction_no, sale_date, product_no, customer_no, quantity, price,
    count(*) AS copies, count(DISTINCT delivery_date) AS deliveries,
    min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery,
    (sum(amount) - min(amount))::DOUBLE AS excess_sales
FROM sale_lines
GROUP BY ALL
HAVING copies >= 2
