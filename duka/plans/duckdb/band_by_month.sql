SELECT year, month, revenue_band, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue
FROM loaded_transactions GROUP BY year, month, revenue_band
