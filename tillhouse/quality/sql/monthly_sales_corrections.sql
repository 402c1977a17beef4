-- uses: parsed_lines, sale_lines
WITH medians AS (
    SELECT product_no, list_sort(list(exact_price))[(count(*) + 1) // 2] AS median_price
    FROM sale_lines
    GROUP BY product_no
    HAVING count(*) >= 5
),
lines AS (
    SELECT
        sold_on, units, exact_price,
        row_number() OVER (PARTITION BY transaction_no, sale_date, product_no, customer_no, units, unit_price) > 1
            AS is_copy,
        if(exact_price > 5 * median_price OR 5 * exact_price < median_price, median_price, exact_price) AS fair_price
    FROM parsed_lines
    LEFT JOIN medians USING (product_no)
    WHERE has_keys AND units <> 0 AND unit_price > 0
)
SELECT
    year(sold_on)::INTEGER AS year, month(sold_on)::INTEGER AS month,
    sum(if(units > 0, units * exact_price, 0))::DOUBLE AS reported_sales,
    sum(if(units > 0 AND is_copy, -units * exact_price, 0))::DOUBLE AS copies_effect,
    sum(if(units > 0 AND NOT is_copy, units * (fair_price - exact_price), 0))::DOUBLE AS prices_effect,
    sum(if(units < 0 AND NOT is_copy, units * fair_price, 0))::DOUBLE AS returns_effect,
    sum(if(is_copy, 0, units * fair_price))::DOUBLE AS corrected_sales
FROM lines
GROUP BY ALL
