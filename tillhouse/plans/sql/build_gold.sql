-- uses: top_products, sales_by_country_year, monthly_sales, customer_lifetime_value
WITH totals (mart, row_count, total_quantity, total_sales) AS (
    SELECT 'gold_top_products', count(*), sum(total_quantity), sum(total_sales) FROM top_products
    UNION ALL
    SELECT 'gold_sales_country_year', count(*), sum(total_quantity), sum(total_sales) FROM sales_by_country_year
    UNION ALL
    SELECT 'gold_monthly_sales', count(*), sum(total_quantity), sum(total_sales) FROM monthly_sales
    UNION ALL
    SELECT 'gold_customer_lifetime_value', count(*), sum(total_quantity), sum(total_sales) FROM customer_lifetime_value
)
SELECT mart, row_count, coalesce(total_quantity, 0)::BIGINT AS total_quantity, coalesce(total_sales, 0) AS total_sales
FROM totals
