SELECT year, month, shop_name, transactions, revenue,
  CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT year, month, shop_name, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue FROM loaded_transactions
      WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month, shop_name)
