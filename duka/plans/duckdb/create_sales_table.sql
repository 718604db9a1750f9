SELECT CAST(position AS INTEGER) AS position, column_name, data_type, CAST(max_length AS INTEGER) AS max_length
FROM (VALUES
  (1, 'transaction_id', 'string', 50),
  (2, 'transaction_date', 'timestamp_ntz', NULL),
  (3, 'year', 'int', NULL),
  (4, 'month', 'int', NULL),
  (5, 'month_name', 'string', 20),
  (6, 'hour_of_day', 'int', NULL),
  (7, 'day_of_week', 'string', 20),
  (8, 'is_weekend', 'boolean', NULL),
  (9, 'shop_name', 'string', 100),
  (10, 'county', 'string', 100),
  (11, 'product_category', 'string', 100),
  (12, 'quantity', 'int', NULL),
  (13, 'unit_price', 'decimal(12,2)', NULL),
  (14, 'amount', 'decimal(12,2)', NULL),
  (15, 'payment_method', 'string', 50),
  (16, 'mpesa_ref', 'string', 50),
  (17, 'is_mpesa', 'boolean', NULL),
  (18, 'revenue_band', 'string', 20),
  (19, 'customer_phone', 'string', 20)
) AS t(position, column_name, data_type, max_length)
