SELECT product_no, min(product_name) AS product_name, 2024 AS year, 1 AS month, 15 AS day
FROM raw_products
WHERE product_no IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_no
