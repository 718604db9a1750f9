-- with: listed, survivors, clean, stored_after
SELECT year, month, month_name, dimension, label, count(*) AS transactions, count(amount) AS amounts, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM (
  SELECT year, month, month_name, 'county' AS dimension, county AS label, amount FROM stored_after
  UNION ALL
  SELECT year, month, month_name, 'product_category' AS dimension, product_category AS label, amount FROM stored_after
  UNION ALL
  SELECT year, month, month_name, 'payment_method' AS dimension, payment_method AS label, amount FROM stored_after
  UNION ALL
  SELECT year, month, month_name, 'shop_name' AS dimension, shop_name AS label, amount FROM stored_after
  UNION ALL
  SELECT year, month, month_name, 'revenue_band' AS dimension, revenue_band AS label, amount FROM stored_after
)
GROUP BY ALL
