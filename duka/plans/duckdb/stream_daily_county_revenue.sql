SELECT county, CAST(transaction_date AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue
FROM loaded_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
