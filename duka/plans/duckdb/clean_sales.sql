-- with: listed, survivors, clean
SELECT transaction_id, transaction_date, year, month, month_name, hour_of_day, day_of_week, is_weekend, shop_name, county, product_category, quantity, unit_price, amount, payment_method, mpesa_ref, is_mpesa, revenue_band, customer_phone FROM clean
