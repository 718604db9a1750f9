SELECT month_name, CAST(COUNT(*) AS BIGINT) AS total_transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
FROM loaded_transactions GROUP BY month_name, month
ORDER BY month ASC NULLS LAST, month_name ASC NULLS LAST
