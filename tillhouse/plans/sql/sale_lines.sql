-- The valid order lines with their day of sale and exact amount.
-- uses: parsed_lines
SELECT
    transaction_no, sale_date, product_no, customer_no, units AS quantity, unit_price AS price, exact_price,
    delivery_date, sold_on, units * exact_price AS amount
FROM parsed_lines
WHERE has_keys AND units > 0 AND unit_price > 0
