SELECT * FROM raw_transactions WHERE transaction_no IS NOT NULL AND customer_no IS NOT NULL AND product_no IS NOT NULL
