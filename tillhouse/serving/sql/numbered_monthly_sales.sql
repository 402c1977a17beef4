-- uses: monthly_sales
SELECT row_number() OVER (ORDER BY year NULLS LAST, month NULLS LAST, country) AS row_no, * EXCLUDE (country)
FROM monthly_sales
