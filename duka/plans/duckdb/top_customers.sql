-- with: stored
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer ASC) AS INTEGER) AS rank, customer, transactions, revenue
FROM (SELECT customer, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue FROM stored WHERE customer_phone IS NOT NULL GROUP BY customer)
ORDER BY revenue DESC NULLS LAST, customer ASC LIMIT 100
