SELECT product_category,
  CASE WHEN (COUNT(quantity)) = 0 OR (SUM(quantity)) IS NULL THEN NULL ELSE CAST(sign(CAST((SUM(quantity)) * 100 AS HUGEINT)) * ((2 * abs(CAST((SUM(quantity)) * 100 AS HUGEINT)) + (COUNT(quantity))) // (2 * (COUNT(quantity)))) / 100.0 AS DECIMAL(16,2)) END AS avg_quantity,
  CASE WHEN (COUNT(unit_price)) = 0 OR (SUM(unit_price)) IS NULL THEN NULL ELSE CAST(sign(CAST((SUM(unit_price)) * 100 AS HUGEINT)) * ((2 * abs(CAST((SUM(unit_price)) * 100 AS HUGEINT)) + (COUNT(unit_price))) // (2 * (COUNT(unit_price)))) / 100.0 AS DECIMAL(16,2)) END AS avg_unit_price,
  MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM loaded_transactions GROUP BY product_category
