-- with: stored
SELECT a.shop_name AS shop_a, b.shop_name AS shop_b, CAST(COUNT(*) AS BIGINT) AS shared,
  CAST(COUNT(*) AS DOUBLE) / (MAX(sa.n) + MAX(sb.n) - COUNT(*)) AS jaccard
FROM (SELECT DISTINCT customer, shop_name FROM stored WHERE customer_phone IS NOT NULL AND shop_name IS NOT NULL) a
JOIN (SELECT DISTINCT customer, shop_name FROM stored WHERE customer_phone IS NOT NULL AND shop_name IS NOT NULL) b
  ON a.customer = b.customer AND a.shop_name < b.shop_name
JOIN (SELECT shop_name, COUNT(DISTINCT customer) AS n FROM stored WHERE customer_phone IS NOT NULL GROUP BY shop_name) sa ON sa.shop_name = a.shop_name
JOIN (SELECT shop_name, COUNT(DISTINCT customer) AS n FROM stored WHERE customer_phone IS NOT NULL GROUP BY shop_name) sb ON sb.shop_name = b.shop_name
GROUP BY a.shop_name, b.shop_name
