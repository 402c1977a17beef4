-- uses: sale_lines
SELECT
    year(sold_on)::INTEGER AS year, month(sold_on)::INTEGER AS month, delivery_date,
    (delivery_date - last_day(min(sold_on)))::INTEGER AS days_after_month,
    count(*) AS added_lines,
    sum(amount)::DOUBLE AS added_sales,
    (sum(sum(amount)) OVER (PARTITION BY year, month ORDER BY delivery_date))::DOUBLE AS reported_sales,
    reported_sales / nullif(sum(sum(amount)) OVER (PARTITION BY year, month), 0) AS completeness
FROM sale_lines
WHERE sold_on IS NOT NULL
GROUP BY year, month, delivery_date
