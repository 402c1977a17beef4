-- Each customer's row in the customer file and the row that counts for each delivery date.
-- uses: dim_customers
SELECT customer_no, first_name, last_name, email, country_id, NULL::DATE AS valid_from FROM dim_customers
UNION ALL
SELECT customer_no, first_name, last_name, email, country_id, delivery_date
FROM customer_deliveries
WHERE customer_no IS NOT NULL AND email IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_no, delivery_date
    ORDER BY first_name NULLS LAST, last_name NULLS LAST, email, country_id NULLS LAST
) = 1
