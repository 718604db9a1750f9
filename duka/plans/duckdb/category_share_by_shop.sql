SELECT shop_name, product_category, transactions, revenue,
  CASE WHEN (revenue) IS NULL OR (SUM(revenue) OVER (PARTITION BY shop_name)) IS NULL OR (SUM(revenue) OVER (PARTITION BY shop_name)) = 0 THEN NULL ELSE CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((SUM(revenue) OVER (PARTITION BY shop_name)) * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((SUM(revenue) OVER (PARTITION BY shop_name)) * 100 AS HUGEINT))) // (2 * abs(CAST((SUM(revenue) OVER (PARTITION BY shop_name)) * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(22,2)) END AS share_pct
FROM (SELECT shop_name, product_category, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue FROM loaded_transactions GROUP BY shop_name, product_category)
