-- with: stored
SELECT customer, recency_days, frequency, monetary,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer ASC) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER (ORDER BY frequency ASC, customer ASC) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER (ORDER BY monetary ASC, customer ASC) AS INTEGER) AS m_score
FROM (SELECT customer, CAST(DATE '2026-07-01' - CAST(MAX(transaction_date) AS DATE) AS INTEGER) AS recency_days,
             CAST(COUNT(*) AS BIGINT) AS frequency, CAST(coalesce(SUM(amount), 0) AS DECIMAL(22,2)) AS monetary
      FROM stored WHERE customer_phone IS NOT NULL GROUP BY customer)
