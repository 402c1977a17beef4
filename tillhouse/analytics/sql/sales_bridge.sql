-- uses: country_lines
WITH sold AS (
    SELECT country, year(sold_on)::INTEGER AS year, product_no, sum(amount)::DOUBLE AS sales, sum(quantity) AS units
    FROM country_lines
    WHERE country IS NOT NULL AND sold_on IS NOT NULL
    GROUP BY ALL
),
sold_before AS (SELECT country, year + 1 AS year, product_no, sales AS old_sales, units AS old_units FROM sold)
SELECT
    country, year,
    sum(old_sales) AS previous_sales,
    coalesce(sum((sales / units - old_sales / old_units) * units), 0) AS price_effect,
    coalesce(sum((units - old_units) * old_sales / old_units), 0) AS volume_effect,
    coalesce(sum(sales) FILTER (old_units IS NULL), 0) AS new_products_effect,
    coalesce(-sum(old_sales) FILTER (units IS NULL), 0) AS lost_products_effect,
    sum(sales) AS total_sales
FROM sold
FULL JOIN sold_before USING (country, year, product_no)
GROUP BY ALL
HAVING count(units) > 0 AND count(old_units) > 0
