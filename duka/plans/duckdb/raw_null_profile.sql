-- with: listed
SELECT column_name, null_count FROM (
  SELECT 'transaction_id' AS column_name, CAST(count_if(transaction_id IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'transaction_date' AS column_name, CAST(count_if(transaction_date IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'shop_name' AS column_name, CAST(count_if(shop_name IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'county' AS column_name, CAST(count_if(county IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'product_category' AS column_name, CAST(count_if(product_category IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'quantity' AS column_name, CAST(count_if(quantity IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'unit_price' AS column_name, CAST(count_if(unit_price IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'total_amount' AS column_name, CAST(count_if(total_amount IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'payment_method' AS column_name, CAST(count_if(payment_method IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'mpesa_ref' AS column_name, CAST(count_if(mpesa_ref IS NULL) AS BIGINT) AS null_count FROM listed
UNION ALL
  SELECT 'customer_phone' AS column_name, CAST(count_if(customer_phone IS NULL) AS BIGINT) AS null_count FROM listed
) WHERE null_count > 0
