-- The valid order lines with their customer's country, null if unknown.
-- uses: sale_lines, dim_customers, dim_countries
SELECT sale_lines.*, dim_customers.country_id, country_name AS country
FROM sale_lines
LEFT JOIN dim_customers USING (customer_no)
LEFT JOIN dim_countries USING (country_id)
