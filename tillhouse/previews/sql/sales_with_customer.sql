-- uses: country_lines, dim_customers
SELECT
    transaction_no, sale_date, product_no, customer_no, quantity, price, delivery_date,
    first_name, last_name, email, country_lines.country_id, country
FROM country_lines
LEFT JOIN dim_customers USING (customer_no)
