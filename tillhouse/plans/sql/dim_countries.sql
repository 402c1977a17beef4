SELECT country_id, min(country_name) AS country_name, 2024 AS year, 1 AS month, 15 AS day
FROM raw_countries
WHERE country_id IS NOT NULL AND country_name IS NOT NULL
GROUP BY country_id
