-- uses: parsed_lines
SELECT transaction_no, sale_date, product_no, customer_no, units AS quantity, unit_price AS price, delivery_date
FROM parsed_lines
