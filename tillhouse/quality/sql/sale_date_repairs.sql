-- uses: sale_lines
WITH doubtful AS (
    SELECT sale_date, delivery_date, sold_on, count(*) AS line_count, sum(amount)::DOUBLE AS total_sales
    FROM sale_lines
    WHERE sold_on IS NULL OR delivery_date - sold_on NOT BETWEEN 0 AND 180
    GROUP BY ALL
),
readings AS (
    SELECT sale_date, delivery_date, place, method, day::DATE AS day
    FROM doubtful, LATERAL (
        VALUES
            (1, 'with_time', '\d\d?/\d\d?/\d{4} [\d:]+', try_strptime(split_part(sale_date, ' ', 1), '%m/%d/%Y')),
            (2, 'iso', '\d{4}-\d\d?-\d\d?', try_strptime(sale_date, '%Y-%m-%d')),
            (3, 'short_year', '\d\d?/\d\d?/\d\d', try_strptime(sale_date, '%m/%d/%y')),
            (4, 'day_first', '\d\d?/\d\d?/\d{4}', try_strptime(sale_date, '%d/%m/%Y')),
            (5, 'wrong_year', '.*', sold_on + to_years((year(delivery_date) - year(sold_on))::INTEGER)),
            (6, 'wrong_year', '.*', sold_on + to_years((year(delivery_date) - year(sold_on) - 1)::INTEGER))
    ) AS reading (place, method, shape, day)
    WHERE regexp_full_match(sale_date, shape)
)
SELECT
    sale_date, delivery_date, line_count, total_sales,
    arg_min(day, place) AS repaired_on, arg_min(method, place) AS method
FROM doubtful
LEFT JOIN (SELECT * FROM readings WHERE delivery_date - day BETWEEN 0 AND 180) USING (sale_date, delivery_date)
GROUP BY sale_date, delivery_date, line_count, total_sales
