SELECT year, month, month_name, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
FROM loaded_transactions GROUP BY year, month, month_name
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST, month_name ASC NULLS LAST
