SELECT regexp_extract(source_file, 'sales_([0-9]{4}_[0-9]{2})_', 1) AS period,
  transaction_id, transaction_date, shop_name, county, product_category, quantity, unit_price, total_amount, payment_method, mpesa_ref, customer_phone
FROM raw_transactions WHERE starts_with(source_file, 'raw/') AND ends_with(source_file, '.csv')
