-- with: listed
SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT (transaction_date, shop_name, county, product_category, quantity, unit_price, total_amount, payment_method, mpesa_ref, customer_phone)) AS BIGINT) AS versions,
       arg_min(source_file, (source_file, line_no)) AS kept_file,
       CAST(arg_min(line_no, (source_file, line_no)) AS BIGINT) AS kept_line
FROM listed WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING COUNT(*) >= 2
