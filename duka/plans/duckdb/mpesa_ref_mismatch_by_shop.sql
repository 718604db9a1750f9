SELECT shop_name, CAST(COUNT(*) AS BIGINT) AS transactions,
  CAST(count_if(coalesce(is_mpesa, false) AND (mpesa_ref IS NULL OR mpesa_ref = 'N/A')) AS BIGINT) AS mpesa_without_ref,
  CAST(count_if(NOT coalesce(is_mpesa, false) AND mpesa_ref IS NOT NULL AND mpesa_ref <> 'N/A') AS BIGINT) AS ref_without_mpesa
FROM loaded_transactions GROUP BY shop_name
