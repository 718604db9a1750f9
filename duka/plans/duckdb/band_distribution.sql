SELECT revenue_band, transactions, total_revenue,
  CAST(((20000 * CAST(transactions AS HUGEINT) + SUM(transactions) OVER ()) // (2 * CAST(SUM(transactions) OVER () AS HUGEINT))) / 100.0 AS DECIMAL(5,2)) AS pct_of_transactions
FROM (SELECT revenue_band, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue FROM loaded_transactions GROUP BY revenue_band)
ORDER BY CASE revenue_band WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 WHEN 'Premium' THEN 3 WHEN NULL THEN 5 ELSE (CASE WHEN revenue_band IS NULL THEN 5 ELSE 4 END) END, revenue_band ASC NULLS LAST
