-- What the reconciliation shows when all stored tables are right.
-- uses: country_lines
SELECT
    country,
    sum(amount)::DOUBLE AS fact_sales,
    coalesce(sum(amount) FILTER (sold_on IS NULL), 0)::DOUBLE AS undated_sales,
    fact_sales AS ranking_sales,
    CASE WHEN country IS NULL THEN 0 ELSE fact_sales END AS yearly_sales,
    yearly_sales AS monthly_sales,
    fact_sales AS customer_sales,
    true AS balanced
FROM country_lines
GROUP BY country
