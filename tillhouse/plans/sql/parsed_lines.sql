-- Every raw order line, with what can be read of its quantity, price and date.
WITH numbers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(quantity) AS DOUBLE) END AS quantity_number,
        CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(price) AS DOUBLE) END AS price_number
    FROM raw_transactions
)
SELECT
    * EXCLUDE (quantity_number, price_number),
    transaction_no IS NOT NULL AND customer_no IS NOT NULL AND product_no IS NOT NULL AS has_keys,
    try_cast(trunc(quantity_number) AS INTEGER) AS units,
    CASE WHEN isfinite(price_number) THEN price_number END AS unit_price,
    try_cast(price_number::VARCHAR AS DECIMAL(18, 4))::DECIMAL(28, 4) AS exact_price,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND sale_date NOT LIKE '%/0000'
        THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS sold_on
FROM numbers
