-- uses: customer_lifetime_value
SELECT row_number() OVER (ORDER BY total_sales DESC, customer_no) AS row_no, *
FROM customer_lifetime_value
