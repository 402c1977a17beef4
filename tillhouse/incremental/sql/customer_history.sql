-- uses: customer_versions
SELECT
    customer_no, (row_number() OVER in_order)::INTEGER AS version_no, first_name, last_name, email, country_id,
    valid_from, lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM customer_versions
    QUALIFY (first_name, last_name, email, country_id) IS DISTINCT FROM
        lag((first_name, last_name, email, country_id)) OVER (PARTITION BY customer_no ORDER BY valid_from NULLS FIRST)
)
WINDOW in_order AS (PARTITION BY customer_no ORDER BY valid_from NULLS FIRST)
