-- uses: sale_lines
WITH days AS (
    SELECT product_no, sold_on, price
    FROM sale_lines
    WHERE sold_on IS NOT NULL
    GROUP BY product_no, sold_on, price
    QUALIFY row_number() OVER (PARTITION BY product_no, sold_on ORDER BY count(*) DESC, price) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_no ORDER BY sold_on)
            - row_number() OVER (PARTITION BY product_no, price ORDER BY sold_on) AS run
    FROM days
)
SELECT
    product_no, (row_number() OVER (PARTITION BY product_no ORDER BY min(sold_on)))::INTEGER AS period_no, price,
    min(sold_on) AS first_day, max(sold_on) AS last_day, count(*) AS selling_days
FROM runs
GROUP BY product_no, price, run
