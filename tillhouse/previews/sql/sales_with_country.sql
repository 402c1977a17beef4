-- uses: country_lines
SELECT transaction_no, sale_date, product_no, customer_no, quantity, price, delivery_date, country
FROM country_lines
WHERE country IS NOT NULL
