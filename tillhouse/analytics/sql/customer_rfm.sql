-- uses: sale_lines
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        customer_no, (DATE '2024-01-15' - max(sold_on))::INTEGER AS recency_days,
        count(DISTINCT transaction_no) AS total_orders, sum(amount)::DOUBLE AS total_sales
    FROM sale_lines
    WHERE sold_on <= DATE '2024-01-15'
    GROUP BY customer_no
)
