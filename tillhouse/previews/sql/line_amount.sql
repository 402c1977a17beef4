-- uses: sale_lines
SELECT quantity, price, count(*) AS line_count, min(amount)::DOUBLE AS amount FROM sale_lines GROUP BY quantity, price
