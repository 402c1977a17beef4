-- uses: parsed_lines
SELECT
    transaction_no, sale_date, product_no, customer_no, quantity, price, delivery_date,
    CASE
        WHEN NOT has_keys THEN 'missing_key'
        WHEN units IS NULL THEN 'unreadable_quantity'
        WHEN unit_price IS NULL THEN 'unreadable_price'
        WHEN units <= 0 THEN 'quantity_not_positive'
        WHEN unit_price <= 0 THEN 'price_not_positive'
    END AS reason
FROM parsed_lines
WHERE reason IS NOT NULL
