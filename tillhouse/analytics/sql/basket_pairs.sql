-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_no) AS orders FROM basket_items)
SELECT
    a.product_no AS product_a, b.product_no AS product_b,
    count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence_ab, count(*) / b.orders AS confidence_ba,
    count(*) * (SELECT max(basket) FROM basket_items) / (a.orders * b.orders) AS lift
FROM items AS a
JOIN items AS b ON a.basket = b.basket AND a.product_no < b.product_no
GROUP BY a.product_no, b.product_no, a.orders, b.orders
HAVING count(*) >= 5
