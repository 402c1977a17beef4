-- uses: sale_lines, dim_products
SELECT product_no, product_name, max(sold_on) AS last_sold_on, (DATE '2024-01-15' - last_sold_on)::INTEGER AS idle_days
FROM dim_products
LEFT JOIN (SELECT * FROM sale_lines WHERE sold_on <= DATE '2024-01-15') USING (product_no)
GROUP BY product_no, product_name
HAVING idle_days IS NULL OR idle_days > 180
