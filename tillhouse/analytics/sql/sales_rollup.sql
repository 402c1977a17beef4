-- uses: country_lines
SELECT
    CASE grouping(country, year, month)
        WHEN 0 THEN 'country_month' WHEN 1 THEN 'country_year' WHEN 3 THEN 'country'
        WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'all'
    END AS level,
    country, year, month,
    sum(amount)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT (customer_no, transaction_no)) AS total_orders,
    count(DISTINCT customer_no) AS total_customers
FROM (SELECT *, year(sold_on)::INTEGER AS year, month(sold_on)::INTEGER AS month FROM country_lines)
GROUP BY ROLLUP (country), ROLLUP (year, month)
HAVING count(*) > 0
