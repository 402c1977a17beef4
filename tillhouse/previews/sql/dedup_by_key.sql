SELECT *
FROM raw_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_no
    ORDER BY first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST, country_id NULLS LAST
) = 1
