SELECT shop_name, year, month, revenue,
  CAST(SUM(coalesce(revenue, 0)) OVER (PARTITION BY shop_name ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_revenue
FROM (SELECT shop_name, year, month, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue FROM loaded_transactions
      WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY shop_name, year, month)
