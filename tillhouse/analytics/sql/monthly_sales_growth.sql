-- uses: country_lines
WITH months AS (
    SELECT country, year(sold_on) * 12 + month(sold_on) - 1 AS month_no, sum(amount) AS sales
    FROM country_lines
    WHERE country IS NOT NULL AND sold_on IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT country, month_no, coalesce(sales, 0) AS sales
    FROM (
        SELECT country, unnest(generate_series(min(month_no), max(month_no))) AS month_no FROM months GROUP BY country
    )
    LEFT JOIN months USING (country, month_no)
)
SELECT
    country, (month_no // 12)::INTEGER AS year, (month_no % 12 + 1)::INTEGER AS month, sales::DOUBLE AS total_sales,
    (sales - lag(sales) OVER in_order) / nullif(lag(sales) OVER in_order, 0) AS month_growth,
    (sales - lag(sales, 12) OVER in_order) / nullif(lag(sales, 12) OVER in_order, 0) AS year_growth,
    (sum(sales) OVER (PARTITION BY country, month_no // 12 ORDER BY month_no))::DOUBLE AS ytd_sales
FROM series
WINDOW in_order AS (PARTITION BY country ORDER BY month_no)
