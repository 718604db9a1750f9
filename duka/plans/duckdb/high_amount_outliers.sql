SELECT transaction_id, product_category, amount, threshold FROM (
  SELECT transaction_id, product_category, amount,
    MAX(CASE WHEN r = CAST(ceil(0.999 * n) AS BIGINT) THEN amount END) OVER (PARTITION BY product_category) AS threshold
  FROM (SELECT transaction_id, product_category, amount,
               row_number() OVER (PARTITION BY product_category ORDER BY amount) AS r,
               COUNT(*) OVER (PARTITION BY product_category) AS n
        FROM loaded_transactions WHERE amount IS NOT NULL)
) WHERE amount > threshold
