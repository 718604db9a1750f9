SELECT shop_name, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
FROM loaded_transactions GROUP BY shop_name
ORDER BY total_revenue DESC NULLS FIRST, shop_name ASC NULLS LAST LIMIT 5
