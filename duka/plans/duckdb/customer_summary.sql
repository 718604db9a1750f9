-- with: stored
SELECT customer, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue,
  MIN(transaction_date) AS first_purchase, MAX(transaction_date) AS last_purchase,
  CAST(COUNT(DISTINCT shop_name) AS BIGINT) AS shops
FROM stored WHERE customer_phone IS NOT NULL GROUP BY customer
