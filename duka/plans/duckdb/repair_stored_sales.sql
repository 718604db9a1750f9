SELECT transaction_id, transaction_date, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, monthname(transaction_date) AS month_name,
  CAST(hour(transaction_date) AS INTEGER) AS hour_of_day, dayname(transaction_date) AS day_of_week, coalesce(isodow(transaction_date) > 5, false) AS is_weekend,
  shop_name, county, product_category, quantity, unit_price, amount, payment_method, coalesce(mpesa_ref, 'N/A') AS mpesa_ref, payment_method IS NOT DISTINCT FROM 'M-Pesa' AS is_mpesa,
  CASE WHEN amount > 50000 THEN 'Premium' WHEN amount > 10000 THEN 'High' WHEN amount > 1000 THEN 'Medium' WHEN amount > 0 THEN 'Low' END AS revenue_band,
  CASE WHEN regexp_full_match(customer_phone, '7[0-9]{8}(\.0)?') THEN '0' || left(customer_phone, 9) ELSE customer_phone END AS customer_phone
FROM loaded_transactions
