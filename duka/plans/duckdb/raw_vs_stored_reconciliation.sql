-- with: listed, survivors, clean
SELECT CAST(CASE WHEN s.transaction_id IS NOT NULL THEN s.year ELSE c.year END AS INTEGER) AS year,
  CAST(CASE WHEN s.transaction_id IS NOT NULL THEN s.month ELSE c.month END AS INTEGER) AS month,
  CAST(count_if(c.transaction_id IS NOT NULL AND s.transaction_id IS NULL) AS BIGINT) AS raw_only,
  CAST(count_if(c.transaction_id IS NULL AND s.transaction_id IS NOT NULL) AS BIGINT) AS stored_only,
  CAST(count_if(c.transaction_id IS NOT NULL AND s.transaction_id IS NOT NULL) AS BIGINT) AS both
FROM clean c FULL OUTER JOIN loaded_transactions s ON s.transaction_id = c.transaction_id
GROUP BY 1, 2
