SELECT shop_name, hour_of_day AS busiest_hour, transactions FROM (
  SELECT shop_name, hour_of_day, CAST(COUNT(*) AS BIGINT) AS transactions,
         row_number() OVER (PARTITION BY shop_name ORDER BY COUNT(*) DESC, hour_of_day ASC) AS r
  FROM loaded_transactions WHERE hour_of_day IS NOT NULL GROUP BY shop_name, hour_of_day
) WHERE r = 1
