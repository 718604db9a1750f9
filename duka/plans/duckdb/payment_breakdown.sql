SELECT payment_method, transactions, total_revenue,
  CAST(((20000 * CAST(transactions AS HUGEINT) + SUM(transactions) OVER ()) // (2 * CAST(SUM(transactions) OVER () AS HUGEINT))) / 100.0 AS DECIMAL(5,2)) AS pct_of_transactions
FROM (SELECT payment_method, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue FROM loaded_transactions GROUP BY payment_method)
ORDER BY transactions DESC, payment_method ASC NULLS LAST
