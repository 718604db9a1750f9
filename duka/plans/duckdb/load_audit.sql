-- with: listed, survivors, clean
SELECT CAST(COUNT(*) AS BIGINT) AS offered,
  CAST(count_if(s.transaction_id IS NULL) AS BIGINT) AS inserted,
  CAST(count_if(s.transaction_id IS NOT NULL AND c.transaction_date IS NOT DISTINCT FROM s.transaction_date AND c.shop_name IS NOT DISTINCT FROM s.shop_name AND c.county IS NOT DISTINCT FROM s.county AND c.product_category IS NOT DISTINCT FROM s.product_category AND c.quantity IS NOT DISTINCT FROM s.quantity AND c.unit_price IS NOT DISTINCT FROM s.unit_price AND c.amount IS NOT DISTINCT FROM s.amount AND c.payment_method IS NOT DISTINCT FROM s.payment_method) AS BIGINT) AS stored_same,
  CAST(count_if(s.transaction_id IS NOT NULL AND NOT (c.transaction_date IS NOT DISTINCT FROM s.transaction_date AND c.shop_name IS NOT DISTINCT FROM s.shop_name AND c.county IS NOT DISTINCT FROM s.county AND c.product_category IS NOT DISTINCT FROM s.product_category AND c.quantity IS NOT DISTINCT FROM s.quantity AND c.unit_price IS NOT DISTINCT FROM s.unit_price AND c.amount IS NOT DISTINCT FROM s.amount AND c.payment_method IS NOT DISTINCT FROM s.payment_method)) AS BIGINT) AS stored_changed
FROM clean c LEFT JOIN loaded_transactions s ON s.transaction_id = c.transaction_id
