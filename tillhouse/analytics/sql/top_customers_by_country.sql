-- uses: customer_lifetime_value, dim_customers, dim_countries
SELECT
    country_name AS country, customer_no, last_name || ', ' || first_name AS name, total_orders, total_sales,
    total_sales / nullif(sum(total_sales) OVER (PARTITION BY country_name), 0) AS country_share,
    (rank() OVER (PARTITION BY country_name ORDER BY total_sales DESC))::INTEGER AS rank
FROM customer_lifetime_value
LEFT JOIN dim_customers USING (customer_no)
LEFT JOIN dim_countries USING (country_id)
QUALIFY rank <= 5
