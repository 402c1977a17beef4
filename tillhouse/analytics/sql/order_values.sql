-- One row per order.
-- uses: country_lines
SELECT country, customer_no, transaction_no, count(*) AS line_count, sum(amount)::DOUBLE AS order_value
FROM country_lines
GROUP BY ALL
