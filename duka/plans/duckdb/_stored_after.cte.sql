-- The warehouse table after a full run.
SELECT transaction_id, transaction_date, year, month, month_name, hour_of_day, day_of_week, is_weekend, shop_name, county, product_category, quantity, unit_price, amount, payment_method, mpesa_ref, is_mpesa, revenue_band, customer_phone FROM loaded_transactions
UNION ALL
SELECT transaction_id, transaction_date, year, month, month_name, hour_of_day, day_of_week, is_weekend, shop_name, county, product_category, quantity, unit_price, amount, payment_method, mpesa_ref, is_mpesa, revenue_band, customer_phone FROM clean WHERE transaction_id NOT IN (SELECT transaction_id FROM loaded_transactions)
