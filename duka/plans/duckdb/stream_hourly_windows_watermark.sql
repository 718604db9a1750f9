-- with: listed, survivors, clean
SELECT time_bucket(INTERVAL 1 HOUR, transaction_date) AS window_start, CAST(COUNT(*) AS BIGINT) AS transactions,
  CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT *, MAX(transaction_date) OVER (ORDER BY source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM clean)
WHERE prev_max IS NULL OR transaction_date >= prev_max - INTERVAL 48 HOUR
GROUP BY 1
