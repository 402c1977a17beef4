-- uses: parsed_lines
SELECT
    product_no,
    sum(greatest(units, 0))::BIGINT AS sold_quantity,
    (-sum(least(units, 0)))::BIGINT AS returned_quantity,
    sum(greatest(units, 0) * exact_price)::DOUBLE AS gross_sales,
    (-sum(least(units, 0) * exact_price))::DOUBLE AS returned_sales,
    sum(units * exact_price)::DOUBLE AS net_sales,
    returned_quantity / nullif(sold_quantity, 0) AS return_rate
FROM parsed_lines
WHERE has_keys AND units <> 0 AND unit_price > 0
GROUP BY product_no
