SELECT shop_name, max(transaction_date) AS last_sale, count(*) AS sales
FROM loaded_transactions
GROUP BY shop_name
ORDER BY shop_name NULLS FIRST
