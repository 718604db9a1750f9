-- with: listed, survivors, clean
SELECT c.transaction_id, s.transaction_date AS stored_date, c.transaction_date AS offered_date,
  s.amount AS stored_amount, c.amount AS offered_amount,
  list_filter([CASE WHEN c.transaction_date IS DISTINCT FROM s.transaction_date THEN 'transaction_date' END, CASE WHEN c.shop_name IS DISTINCT FROM s.shop_name THEN 'shop_name' END, CASE WHEN c.county IS DISTINCT FROM s.county THEN 'county' END, CASE WHEN c.product_category IS DISTINCT FROM s.product_category THEN 'product_category' END, CASE WHEN c.quantity IS DISTINCT FROM s.quantity THEN 'quantity' END, CASE WHEN c.unit_price IS DISTINCT FROM s.unit_price THEN 'unit_price' END, CASE WHEN c.amount IS DISTINCT FROM s.amount THEN 'amount' END, CASE WHEN c.payment_method IS DISTINCT FROM s.payment_method THEN 'payment_method' END], lambda x: x IS NOT NULL) AS changed_columns
FROM clean c JOIN loaded_transactions s ON s.transaction_id = c.transaction_id
WHERE NOT (c.transaction_date IS NOT DISTINCT FROM s.transaction_date AND c.shop_name IS NOT DISTINCT FROM s.shop_name AND c.county IS NOT DISTINCT FROM s.county AND c.product_category IS NOT DISTINCT FROM s.product_category AND c.quantity IS NOT DISTINCT FROM s.quantity AND c.unit_price IS NOT DISTINCT FROM s.unit_price AND c.amount IS NOT DISTINCT FROM s.amount AND c.payment_method IS NOT DISTINCT FROM s.payment_method)
