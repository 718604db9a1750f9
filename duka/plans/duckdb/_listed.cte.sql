-- Lines of listed objects (key starts with 'raw/' and ends with '.csv'), missing-value tokens as NULL.
SELECT source_file, line_no,
  CASE WHEN transaction_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_id END AS transaction_id,
  CASE WHEN transaction_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_date END AS transaction_date,
  CASE WHEN shop_name IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE shop_name END AS shop_name,
  CASE WHEN county IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE county END AS county,
  CASE WHEN product_category IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE product_category END AS product_category,
  CASE WHEN quantity IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE quantity END AS quantity,
  CASE WHEN unit_price IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit_price END AS unit_price,
  CASE WHEN total_amount IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE total_amount END AS total_amount,
  CASE WHEN payment_method IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_method END AS payment_method,
  CASE WHEN mpesa_ref IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE mpesa_ref END AS mpesa_ref,
  CASE WHEN customer_phone IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE customer_phone END AS customer_phone
FROM raw_transactions
WHERE starts_with(source_file, 'raw/') AND ends_with(source_file, '.csv')
