-- with: listed, survivors
SELECT source_file, line_no, transaction_id, 'null_id' AS reason FROM listed WHERE transaction_id IS NULL
UNION ALL
SELECT source_file, line_no, transaction_id, reason FROM survivors WHERE reason IS NOT NULL
