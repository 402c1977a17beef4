-- uses: sale_lines
WITH running AS (
    SELECT
        product_no, sales, row_number() OVER best_first AS row_no,
        sum(sales) OVER best_first AS so_far, sum(sales) OVER () AS all_sales
    FROM (SELECT product_no, sum(amount) AS sales FROM sale_lines GROUP BY product_no)
    WINDOW best_first AS (ORDER BY sales DESC, product_no)
)
SELECT
    product_no, row_no, sales::DOUBLE AS total_sales, so_far / nullif(all_sales, 0) AS cumulative_share,
    CASE
        WHEN all_sales = 0 THEN NULL
        WHEN so_far - sales < 0.80 * all_sales THEN 'A'
        WHEN so_far - sales < 0.95 * all_sales THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM running
