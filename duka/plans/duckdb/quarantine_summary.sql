-- with: listed, survivors
SELECT source_file, reason, CAST(COUNT(*) AS BIGINT) AS lines, MIN(line_no) AS first_line FROM (
  SELECT source_file, line_no, 'null_id' AS reason FROM listed WHERE transaction_id IS NULL
  UNION ALL
  SELECT source_file, line_no, reason FROM survivors WHERE reason IS NOT NULL
) GROUP BY source_file, reason
