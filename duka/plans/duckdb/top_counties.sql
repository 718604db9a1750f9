SELECT county, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
FROM loaded_transactions GROUP BY county
ORDER BY total_revenue DESC NULLS FIRST, county ASC NULLS LAST LIMIT 5
