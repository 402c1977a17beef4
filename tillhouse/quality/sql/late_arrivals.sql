-- uses: sale_lines
SELECT
    delivery_date,
    count(*) AS line_count,
    count(*) FILTER (sold_on IS NULL) AS undated_lines,
    count(*) FILTER (lag_days < 0) AS future_lines,
    count(*) FILTER (lag_days > 7) AS late_lines,
    coalesce(sum(amount) FILTER (lag_days > 7), 0)::DOUBLE AS late_sales,
    count(DISTINCT date_trunc('month', sold_on)) FILTER (lag_days > 7) AS late_months,
    max(lag_days)::INTEGER AS max_lag_days
FROM (SELECT *, delivery_date - sold_on AS lag_days FROM sale_lines)
GROUP BY delivery_date
