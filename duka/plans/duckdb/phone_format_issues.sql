-- with: listed
SELECT issue, CAST(COUNT(*) AS BIGINT) AS lines, MIN(customer_phone) AS example FROM (
  SELECT customer_phone,
    CASE WHEN customer_phone IS NULL THEN 'missing'
         WHEN regexp_full_match(customer_phone, '07[0-9]{8}') THEN NULL
         WHEN regexp_full_match(customer_phone, '7[0-9]{8}') THEN 'no_leading_zero'
         WHEN contains(customer_phone, ' ') THEN 'has_space'
         ELSE 'other' END AS issue
  FROM listed
) WHERE issue IS NOT NULL GROUP BY issue
