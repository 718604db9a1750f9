SELECT county, day, revenue,
  CAST(SUM(coalesce(revenue, 0)) OVER (PARTITION BY county ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS revenue_7d
FROM (SELECT county, CAST(transaction_date AS DATE) AS day, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue FROM loaded_transactions
      WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
