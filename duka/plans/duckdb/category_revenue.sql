SELECT product_category, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue,
  CASE WHEN (COUNT(amount)) = 0 OR (SUM(amount)) IS NULL THEN NULL ELSE CAST(sign(CAST((SUM(amount)) * 100 AS HUGEINT)) * ((2 * abs(CAST((SUM(amount)) * 100 AS HUGEINT)) + (COUNT(amount))) // (2 * (COUNT(amount)))) / 100.0 AS DECIMAL(16,2)) END AS avg_transaction
FROM loaded_transactions GROUP BY product_category
ORDER BY total_revenue DESC NULLS FIRST, product_category ASC NULLS LAST
