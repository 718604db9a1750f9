-- Keep-first survivors of the listed lines with the first failing check, NULL when valid.
SELECT *,
  CASE
    WHEN transaction_date IS NULL
      OR NOT regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      OR try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date'
    WHEN quantity IS NULL OR NOT regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_quantity'
    WHEN (unit_price IS NOT NULL AND NOT regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?'))
      OR (total_amount IS NOT NULL AND NOT regexp_full_match(total_amount, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_money'
    WHEN coalesce(abs(round_even(CAST(unit_price AS DOUBLE) * 100, 0) / 100) >= 1e10, false)
      OR coalesce(abs(round_even(CAST(total_amount AS DOUBLE) * 100, 0) / 100) >= 1e10, false) THEN 'money_overflow'
    WHEN coalesce(length(transaction_id) > 50, false) OR coalesce(length(payment_method) > 50, false)
      OR coalesce(length(mpesa_ref) > 50, false) OR coalesce(length(shop_name) > 100, false)
      OR coalesce(length(county) > 100, false) OR coalesce(length(product_category) > 100, false)
      OR coalesce(length(customer_phone) > 20, false) THEN 'too_long'
  END AS reason
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, line_no) AS _pos
  FROM listed WHERE transaction_id IS NOT NULL
) WHERE _pos = 1
