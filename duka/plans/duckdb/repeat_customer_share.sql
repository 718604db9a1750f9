-- with: stored
SELECT year, month, CAST(COUNT(*) AS BIGINT) AS customers, CAST(count_if(idx > first_idx) AS BIGINT) AS returning,
  CAST(((20000 * CAST(count_if(idx > first_idx) AS HUGEINT) + COUNT(*)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100.0 AS DECIMAL(5,2)) AS returning_pct
FROM (SELECT customer, year, month, idx, MIN(idx) OVER (PARTITION BY customer) AS first_idx
      FROM (SELECT DISTINCT customer, year, month, year * 12 + month - 1 AS idx FROM stored
            WHERE customer_phone IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL))
GROUP BY year, month
