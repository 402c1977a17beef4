SELECT customer_no, first_name, last_name, email, country_id, 2024 AS year, 1 AS month, 15 AS day
FROM raw_customers
WHERE customer_no IS NOT NULL AND email IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_no
    ORDER BY first_name NULLS LAST, last_name NULLS LAST, email, country_id NULLS LAST
) = 1
