-- with: stored
SELECT mpesa_ref, CAST(COUNT(*) AS BIGINT) AS transactions, list_sort(list(transaction_id)) AS transaction_ids,
  CAST(COUNT(DISTINCT customer) AS BIGINT) AS customers
FROM stored WHERE mpesa_ref IS NOT NULL AND mpesa_ref <> 'N/A'
GROUP BY mpesa_ref HAVING COUNT(*) >= 2
