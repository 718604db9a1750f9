SELECT header, CAST(COUNT(*) AS BIGINT) AS files,
  CASE WHEN header IS NULL THEN ['transaction_id','transaction_date','shop_name','county','product_category','quantity','unit_price','total_amount','payment_method','mpesa_ref','customer_phone']
       ELSE list_filter(['transaction_id','transaction_date','shop_name','county','product_category','quantity','unit_price','total_amount','payment_method','mpesa_ref','customer_phone'], lambda x: NOT list_contains(string_split(header, ','), x)) END AS missing_columns,
  CASE WHEN header IS NULL THEN CAST([] AS VARCHAR[])
       ELSE list_filter(string_split(header, ','), lambda x: NOT list_contains(['transaction_id','transaction_date','shop_name','county','product_category','quantity','unit_price','total_amount','payment_method','mpesa_ref','customer_phone'], x)) END AS extra_columns,
  coalesce(list_filter(string_split(header, ','), lambda x: list_contains(['transaction_id','transaction_date','shop_name','county','product_category','quantity','unit_price','total_amount','payment_method','mpesa_ref','customer_phone'], x))
           <> list_filter(['transaction_id','transaction_date','shop_name','county','product_category','quantity','unit_price','total_amount','payment_method','mpesa_ref','customer_phone'], lambda x: list_contains(string_split(header, ','), x)), false) AS reordered
FROM raw_files
WHERE starts_with(object_key, 'raw/') AND ends_with(object_key, '.csv')
GROUP BY header
