SELECT county, transactions, revenue,
  CAST(((20000 * CAST(transactions AS HUGEINT) + SUM(transactions) OVER ()) // (2 * CAST(SUM(transactions) OVER () AS HUGEINT))) / 100.0 AS DECIMAL(5,2)) AS pct_of_transactions,
  CASE WHEN (revenue) IS NULL OR (SUM(revenue) OVER ()) IS NULL OR (SUM(revenue) OVER ()) = 0 THEN NULL ELSE CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((SUM(revenue) OVER ()) * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((SUM(revenue) OVER ()) * 100 AS HUGEINT))) // (2 * abs(CAST((SUM(revenue) OVER ()) * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(22,2)) END AS pct_of_revenue
FROM (SELECT county, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue FROM loaded_transactions GROUP BY county)
