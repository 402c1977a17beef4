-- uses: basket_items
WITH needed AS (SELECT greatest(10, max(basket) / 10000) FROM basket_items),
twos AS (
    SELECT basket, a.product_no AS p1, b.product_no AS p2, count(*) OVER (PARTITION BY p1, p2) AS n
    FROM basket_items AS a JOIN basket_items AS b USING (basket)
    WHERE p1 < p2
    QUALIFY n >= (FROM needed)
),
threes AS (
    SELECT basket, p1, p2, product_no AS p3, count(*) OVER (PARTITION BY p1, p2, product_no) AS n3
    FROM twos JOIN basket_items USING (basket)
    WHERE p2 < product_no
    QUALIFY n3 >= (FROM needed)
),
fours AS (
    SELECT p1, p2, p3, product_no AS p4, count(*) AS n4
    FROM threes JOIN basket_items USING (basket)
    WHERE p3 < product_no
    GROUP BY ALL
    HAVING n4 >= (FROM needed)
)
SELECT p1 AS product_1, p2 AS product_2, p3 AS product_3, p4 AS product_4, 4 AS set_size, n4 AS set_orders FROM fours
UNION
SELECT p1, p2, p3, NULL, 3, n3 FROM threes
UNION
SELECT p1, p2, NULL, NULL, 2, n FROM twos
