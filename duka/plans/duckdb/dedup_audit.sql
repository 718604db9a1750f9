-- with: listed
SELECT CAST(COUNT(*) AS BIGINT) AS rows_in,
       CAST(count_if(transaction_id IS NULL) AS BIGINT) AS null_id_rows,
       CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS rows_out,
       CAST(COUNT(*) - count_if(transaction_id IS NULL) - COUNT(DISTINCT transaction_id) AS BIGINT) AS duplicates_removed
FROM listed
