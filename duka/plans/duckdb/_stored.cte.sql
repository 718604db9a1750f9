-- The stored table with the customer key (phone without one trailing '.0').
SELECT *, CASE WHEN customer_phone LIKE '%.0' THEN left(customer_phone, length(customer_phone) - 2)
               ELSE customer_phone END AS customer
FROM loaded_transactions
