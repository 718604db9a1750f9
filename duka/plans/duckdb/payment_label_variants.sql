-- with: listed
SELECT payment_method AS label, CAST(COUNT(*) AS BIGINT) AS lines,
  CASE replace(replace(lower(payment_method), ' ', ''), '-', '')
    WHEN 'mpesa' THEN 'M-Pesa' WHEN 'cash' THEN 'Cash' WHEN 'card' THEN 'Card' WHEN 'banktransfer' THEN 'Bank Transfer' END AS canonical
FROM listed
WHERE payment_method IS NOT NULL AND payment_method NOT IN ('M-Pesa', 'Cash', 'Card', 'Bank Transfer')
GROUP BY payment_method
