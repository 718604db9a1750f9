WITH
monthly AS (
  SELECT month_name AS label, month, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
  FROM loaded_transactions GROUP BY month_name, month
),
county AS (
  SELECT county AS label, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
  FROM loaded_transactions GROUP BY county
),
category AS (
  SELECT product_category AS label, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue,
         SUM(amount) AS s, COUNT(amount) AS n
  FROM loaded_transactions GROUP BY product_category
),
payment AS (
  SELECT payment_method AS label, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
  FROM loaded_transactions GROUP BY payment_method
),
shop AS (
  SELECT shop_name AS label, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
  FROM loaded_transactions GROUP BY shop_name
),
band AS (
  SELECT revenue_band AS label, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
  FROM loaded_transactions GROUP BY revenue_band
)
SELECT 'monthly_revenue' AS report,
  CAST(row_number() OVER (ORDER BY month ASC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS position,
  label, CAST(transactions AS BIGINT) AS transactions, total_revenue,
  CAST(NULL AS DECIMAL(16,2)) AS avg_transaction, CAST(NULL AS DECIMAL(5,2)) AS pct_of_transactions
FROM monthly
UNION ALL
SELECT * FROM (
  SELECT 'top_counties', CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, label ASC NULLS LAST) AS INTEGER) AS position,
    label, CAST(transactions AS BIGINT), total_revenue, CAST(NULL AS DECIMAL(16,2)), CAST(NULL AS DECIMAL(5,2))
  FROM county
) WHERE position <= 5
UNION ALL
SELECT 'category_revenue', CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, label ASC NULLS LAST) AS INTEGER),
  label, CAST(transactions AS BIGINT), total_revenue,
  CASE WHEN n = 0 OR s IS NULL THEN NULL ELSE CAST(sign(CAST(s * 100 AS HUGEINT)) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n)) / 100.0 AS DECIMAL(16,2)) END,
  CAST(NULL AS DECIMAL(5,2))
FROM category
UNION ALL
SELECT 'payment_breakdown', CAST(row_number() OVER (ORDER BY transactions DESC, label ASC NULLS LAST) AS INTEGER),
  label, CAST(transactions AS BIGINT), total_revenue, CAST(NULL AS DECIMAL(16,2)),
  CAST(((20000 * CAST(transactions AS HUGEINT) + SUM(transactions) OVER ()) // (2 * CAST(SUM(transactions) OVER () AS HUGEINT))) / 100.0 AS DECIMAL(5,2))
FROM payment
UNION ALL
SELECT * FROM (
  SELECT 'top_shops', CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, label ASC NULLS LAST) AS INTEGER) AS position,
    label, CAST(transactions AS BIGINT), total_revenue, CAST(NULL AS DECIMAL(16,2)), CAST(NULL AS DECIMAL(5,2))
  FROM shop
) WHERE position <= 5
UNION ALL
SELECT 'band_distribution',
  CAST(row_number() OVER (ORDER BY CASE label WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 WHEN 'Premium' THEN 3
                                    ELSE (CASE WHEN label IS NULL THEN 5 ELSE 4 END) END, label ASC NULLS LAST) AS INTEGER),
  label, CAST(transactions AS BIGINT), total_revenue, CAST(NULL AS DECIMAL(16,2)),
  CAST(((20000 * CAST(transactions AS HUGEINT) + SUM(transactions) OVER ()) // (2 * CAST(SUM(transactions) OVER () AS HUGEINT))) / 100.0 AS DECIMAL(5,2))
FROM band
