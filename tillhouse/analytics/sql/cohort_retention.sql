-- uses: sale_lines
WITH dated AS (SELECT * FROM sale_lines WHERE sold_on IS NOT NULL),
cohorts AS (
    SELECT customer_no, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_no, date_trunc('month', min(sold_on))::DATE AS cohort_month FROM dated GROUP BY customer_no)
),
cells AS (
    SELECT
        cohort_month, date_diff('month', cohort_month, sold_on)::INTEGER AS months_since, cohort_size,
        count(DISTINCT customer_no) AS active_customers, sum(amount) AS sales
    FROM dated
    JOIN cohorts USING (customer_no)
    GROUP BY ALL
)
SELECT
    cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention,
    sales::DOUBLE AS total_sales,
    sum(sales) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_customer
FROM cells
