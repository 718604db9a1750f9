-- Valid survivors cast, rounded, filled and derived into the 19 warehouse columns.
SELECT transaction_id, ts AS transaction_date,
  CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  strftime(ts, '%B') AS month_name, CAST(hour(ts) AS INTEGER) AS hour_of_day,
  strftime(ts, '%A') AS day_of_week, isodow(ts) >= 6 AS is_weekend,
  shop_name, county, product_category,
  CAST(trunc(CAST(quantity AS DOUBLE)) AS INTEGER) AS quantity,
  CAST(round_even(CAST(unit_price AS DOUBLE) * 100, 0) / 100 AS DECIMAL(12,2)) AS unit_price,
  amount,
  payment_method, coalesce(mpesa_ref, 'N/A') AS mpesa_ref,
  coalesce(payment_method = 'M-Pesa', false) AS is_mpesa,
  CASE WHEN amount > 0 AND amount <= 1000 THEN 'Low'
       WHEN amount > 1000 AND amount <= 10000 THEN 'Medium'
       WHEN amount > 10000 AND amount <= 50000 THEN 'High'
       WHEN amount > 50000 THEN 'Premium' END AS revenue_band,
  customer_phone, source_file, line_no
FROM (
  SELECT *, strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS ts,
    CAST(round_even(CAST(total_amount AS DOUBLE) * 100, 0) / 100 AS DECIMAL(12,2)) AS amount
  FROM survivors WHERE reason IS NULL
)
