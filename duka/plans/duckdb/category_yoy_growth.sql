SELECT a.product_category, a.year, a.month, a.revenue, b.revenue AS prev_year_revenue,
  CASE WHEN (a.revenue - b.revenue) IS NULL OR (b.revenue) IS NULL OR (b.revenue) = 0 THEN NULL ELSE CAST(sign(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) * sign(CAST((b.revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) + abs(CAST((b.revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((b.revenue) * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(22,2)) END AS yoy_pct
FROM (SELECT product_category, year, month, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue, year * 12 + month - 1 AS idx
      FROM loaded_transactions WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY product_category, year, month) a
LEFT JOIN (SELECT product_category, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue, year * 12 + month - 1 AS idx
      FROM loaded_transactions WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY product_category, year, month) b
  ON a.product_category IS NOT DISTINCT FROM b.product_category AND b.idx = a.idx - 12
