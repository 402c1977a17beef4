-- uses: customer_lifetime_value
SELECT * FROM customer_lifetime_value
