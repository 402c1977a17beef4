-- uses: sale_lines, customer_history, dim_countries
SELECT
    year(sold_on)::INTEGER AS year, country_name AS country,
    sum(amount)::DOUBLE AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM sale_lines AS s
LEFT JOIN customer_history AS h
    ON s.customer_no = h.customer_no
    AND sold_on >= coalesce(valid_from, DATE '-infinity')
    AND sold_on < coalesce(valid_to, DATE 'infinity')
LEFT JOIN dim_countries USING (country_id)
GROUP BY ALL
