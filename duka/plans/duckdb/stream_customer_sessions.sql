-- with: stored
SELECT customer, MIN(transaction_date) AS session_start, MAX(transaction_date) AS session_end,
  CAST(COUNT(*) AS BIGINT) AS purchases, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT *, SUM(CASE WHEN prev IS NULL OR transaction_date > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer ORDER BY transaction_date, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
      FROM (SELECT *, lag(transaction_date) OVER (PARTITION BY customer ORDER BY transaction_date, transaction_id) AS prev
            FROM stored WHERE customer_phone IS NOT NULL AND transaction_date IS NOT NULL))
GROUP BY customer, session_no
