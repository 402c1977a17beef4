-- uses: country_lines, dim_products
WITH ranked AS (
    SELECT
        country, first_day, product_no, sum(amount)::DOUBLE AS total_sales,
        (rank() OVER (PARTITION BY country, first_day ORDER BY sum(amount) DESC))::INTEGER AS rank
    FROM (SELECT *, date_trunc('month', sold_on) AS first_day FROM country_lines)
    WHERE country IS NOT NULL AND first_day IS NOT NULL
    GROUP BY country, first_day, product_no
)
SELECT
    country, year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
    product_no, product_name, total_sales, rank, previous_rank
FROM ranked
LEFT JOIN (
    SELECT country, first_day + INTERVAL 1 MONTH AS first_day, product_no, rank AS previous_rank FROM ranked
) USING (country, first_day, product_no)
LEFT JOIN dim_products USING (product_no)
WHERE rank <= 5
