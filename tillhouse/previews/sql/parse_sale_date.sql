-- uses: parsed_lines
SELECT sale_date, count(*) AS line_count, sold_on, year(sold_on)::INTEGER AS year, month(sold_on)::INTEGER AS month
FROM parsed_lines
GROUP BY sale_date, sold_on
