-- uses: parsed_lines
WITH measured AS (
    SELECT
        delivery_date,
        unnest(['rows', 'customers', 'rejected_share', 'undated_share']) AS measure,
        unnest([
            count(*),
            count(DISTINCT customer_no),
            count(*) FILTER ((has_keys AND units > 0 AND unit_price > 0) IS NOT TRUE) / count(*),
            count(*) FILTER (sold_on IS NULL) / count(*)
        ]) AS value
    FROM parsed_lines
    GROUP BY delivery_date
),
arrived AS (
    SELECT
        *,
        row_number() OVER in_order - 1 AS earlier,
        lead(delivery_date) OVER in_order AS next_date,
        median(value) OVER (in_order ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS usual_value,
        median(value) OVER (in_order ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS usual_afterwards
    FROM measured
    LEFT JOIN (SELECT delivery_date + 364 AS delivery_date, measure, value AS last_year FROM measured)
        USING (delivery_date, measure)
    WINDOW in_order AS (PARTITION BY measure ORDER BY delivery_date)
)
SELECT
    delivery_date, measure, value, usual_value,
    CASE
        WHEN earlier < 3 THEN false
        WHEN measure LIKE '%share' THEN value > usual_value + 0.05
        WHEN value BETWEEN last_year / 2 AND last_year * 2 THEN false
        ELSE value NOT BETWEEN usual_value / 2 AND usual_value * 2
    END AS alarm
FROM arrived
UNION ALL
SELECT delivery_date + unnest(range(7, next_date - delivery_date - 3, 7))::INTEGER, measure, 0, usual_afterwards, true
FROM arrived
WHERE measure NOT LIKE '%share'
