-- uses: country_lines
SELECT
    year(sold_on)::INTEGER AS year, country,
    sum(amount)::DOUBLE AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM country_lines
WHERE country IS NOT NULL
GROUP BY ALL
