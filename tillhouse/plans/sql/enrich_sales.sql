-- uses: country_lines, dim_products
SELECT
    transaction_no, sold_on, product_no, product_name, customer_no, country_id, country, quantity, price,
    amount::DOUBLE AS amount
FROM country_lines
LEFT JOIN dim_products USING (product_no)
