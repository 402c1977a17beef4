-- uses: parsed_lines, sale_lines
WITH matched AS (
    SELECT
        *,
        (
            SELECT max({'day': s.sold_on, 'number': s.transaction_no})
            FROM sale_lines AS s
            WHERE s.customer_no = r.customer_no AND s.product_no = r.product_no AND s.sold_on <= r.sold_on
        ) AS sale
    FROM parsed_lines AS r
    WHERE has_keys AND units < 0 AND unit_price > 0
)
SELECT
    transaction_no AS return_no, customer_no, product_no, matched.sold_on AS returned_on,
    -(units::BIGINT) AS returned_quantity, sale.number AS sale_no, sale.day AS sold_on,
    (matched.sold_on - sale.day)::INTEGER AS days_kept
FROM matched
