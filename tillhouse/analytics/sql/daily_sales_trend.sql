-- uses: country_lines
WITH purchases AS (
    SELECT country, sold_on, customer_no, sum(amount) AS sales
    FROM country_lines
    WHERE country IS NOT NULL AND sold_on IS NOT NULL
    GROUP BY ALL
)
SELECT
    country, purchases.sold_on + age::INTEGER AS sold_on,
    (sum(sales) FILTER (age = 0))::DOUBLE AS day_sales,
    (sum(sales) FILTER (age < 7))::DOUBLE AS sales_7d,
    sum(sales)::DOUBLE AS sales_28d,
    count(DISTINCT customer_no) AS customers_28d
FROM (SELECT *, unnest(range(28)) AS age FROM purchases) AS purchases
GROUP BY 1, 2
HAVING min(age) = 0
