SELECT county, rank, shop_name, transactions, revenue FROM (
  SELECT county, shop_name, transactions, revenue,
    CAST(row_number() OVER (PARTITION BY county ORDER BY revenue DESC NULLS LAST, shop_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT county, shop_name, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue FROM loaded_transactions GROUP BY county, shop_name)
) WHERE rank <= 3
