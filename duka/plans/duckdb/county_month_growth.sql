SELECT a.county, a.year, a.month, a.transactions, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN (a.revenue - b.revenue) IS NULL OR (b.revenue) IS NULL OR (b.revenue) = 0 THEN NULL ELSE CAST(sign(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) * sign(CAST((b.revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) + abs(CAST((b.revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((b.revenue) * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(22,2)) END AS growth_pct
FROM (SELECT county, year, month, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue, year * 12 + month - 1 AS idx
      FROM loaded_transactions WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY county, year, month) a
LEFT JOIN (SELECT county, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue, year * 12 + month - 1 AS idx
      FROM loaded_transactions WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY county, year, month) b
  ON a.county IS NOT DISTINCT FROM b.county AND b.idx = a.idx - 1
