SELECT county, transactions, mpesa_transactions,
  CAST(((20000 * CAST(mpesa_transactions AS HUGEINT) + transactions) // (2 * CAST(transactions AS HUGEINT))) / 100.0 AS DECIMAL(5,2)) AS mpesa_pct,
  CASE WHEN (coalesce(mpesa_revenue, 0)) IS NULL OR (revenue) IS NULL OR (revenue) = 0 THEN NULL ELSE CAST(sign(CAST((coalesce(mpesa_revenue, 0)) * 100 AS HUGEINT)) * sign(CAST((revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((coalesce(mpesa_revenue, 0)) * 100 AS HUGEINT)) + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(22,2)) END AS mpesa_revenue_pct
FROM (SELECT county, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(count_if(is_mpesa) AS BIGINT) AS mpesa_transactions,
             SUM(amount) AS revenue, SUM(CASE WHEN is_mpesa THEN amount END) AS mpesa_revenue
      FROM loaded_transactions GROUP BY county)
