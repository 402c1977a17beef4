-- uses: order_values
SELECT
    country, n AS total_orders, mean_lines, mean_value,
    ascending[(50 * n + 99) // 100] AS median_value,
    ascending[(90 * n + 99) // 100] AS p90_value,
    ascending[(99 * n + 99) // 100] AS p99_value,
    ascending[n] AS max_value
FROM (
    SELECT
        country, count(*) AS n, avg(line_count) AS mean_lines, avg(order_value) AS mean_value,
        list(order_value ORDER BY order_value) AS ascending
    FROM order_values
    GROUP BY country
)
