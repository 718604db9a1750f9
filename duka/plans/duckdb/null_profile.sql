-- with: listed, survivors, clean
SELECT column_name, null_count FROM (
  SELECT 'transaction_id' AS column_name, CAST(count_if(transaction_id IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'transaction_date' AS column_name, CAST(count_if(transaction_date IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'year' AS column_name, CAST(count_if(year IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'month' AS column_name, CAST(count_if(month IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'month_name' AS column_name, CAST(count_if(month_name IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'hour_of_day' AS column_name, CAST(count_if(hour_of_day IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'day_of_week' AS column_name, CAST(count_if(day_of_week IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'is_weekend' AS column_name, CAST(count_if(is_weekend IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'shop_name' AS column_name, CAST(count_if(shop_name IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'county' AS column_name, CAST(count_if(county IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'product_category' AS column_name, CAST(count_if(product_category IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'quantity' AS column_name, CAST(count_if(quantity IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'unit_price' AS column_name, CAST(count_if(unit_price IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'amount' AS column_name, CAST(count_if(amount IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'payment_method' AS column_name, CAST(count_if(payment_method IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'mpesa_ref' AS column_name, CAST(count_if(mpesa_ref IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'is_mpesa' AS column_name, CAST(count_if(is_mpesa IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'revenue_band' AS column_name, CAST(count_if(revenue_band IS NULL) AS BIGINT) AS null_count FROM clean
UNION ALL
  SELECT 'customer_phone' AS column_name, CAST(count_if(customer_phone IS NULL) AS BIGINT) AS null_count FROM clean
) WHERE null_count > 0
