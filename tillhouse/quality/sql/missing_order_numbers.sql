WITH numbers AS (
    SELECT DISTINCT
        upper(regexp_extract(transaction_no, '[A-Za-z]+')) AS series,
        regexp_extract(transaction_no, '[0-9]+')::BIGINT AS number
    FROM raw_transactions
    WHERE regexp_full_match(transaction_no, ' *[A-Za-z]*[0-9]{1,18}(\.0+)? *')
),
followed AS (
    SELECT
        *,
        lead(number) OVER (whole ORDER BY number) AS next,
        count(*) OVER whole / (max(number) OVER whole - min(number) OVER whole + 1) AS fill_rate
    FROM numbers
    WINDOW whole AS (PARTITION BY series)
)
SELECT
    series, number + 1 AS first_missing, next - 1 AS last_missing, next - number - 1 AS missing_orders,
    fill_rate, fill_rate >= 0.9 AS presumed_lost
FROM followed
WHERE next > number + 1
