SELECT county, product_category, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
FROM loaded_transactions GROUP BY county, product_category
