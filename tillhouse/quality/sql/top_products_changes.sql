-- uses: country_lines, top_products
WITH earlier AS (
    SELECT
        country, product_no, sum(amount)::DOUBLE AS old_total_sales, sum(quantity)::BIGINT AS old_total_quantity,
        (rank() OVER (PARTITION BY country ORDER BY sum(amount) DESC))::INTEGER AS old_rank
    FROM country_lines
    WHERE delivery_date < DATE '2023-12-01'
    GROUP BY country, product_no
    QUALIFY old_rank <= 5
)
SELECT
    coalesce(later.country, earlier.country) AS country,
    coalesce(later.product_no, earlier.product_no) AS product_no,
    CASE WHEN old_rank IS NULL THEN 'inserted' WHEN rank IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    total_sales, total_quantity, rank, old_total_sales, old_total_quantity, old_rank
FROM top_products AS later
FULL JOIN earlier ON later.country IS NOT DISTINCT FROM earlier.country AND later.product_no = earlier.product_no
WHERE (total_sales, total_quantity, rank) IS DISTINCT FROM (old_total_sales, old_total_quantity, old_rank)
