-- uses: sale_lines
WITH usual AS (
    SELECT product_no, list(exact_price ORDER BY exact_price)[(count(*) + 1) // 2] AS median_price
    FROM sale_lines
    GROUP BY product_no
    HAVING count(*) >= 5
)
SELECT
    transaction_no, product_no, customer_no, quantity,
    exact_price::DOUBLE AS price, median_price::DOUBLE AS median_price, amount::DOUBLE AS amount
FROM sale_lines
JOIN usual USING (product_no)
WHERE exact_price > 5 * usual.median_price OR 5 * exact_price < usual.median_price
