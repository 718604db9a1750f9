-- with: stored
SELECT CAST(first_idx // 12 AS INTEGER) AS cohort_year, CAST(first_idx % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(idx - first_idx AS INTEGER) AS months_since, CAST(COUNT(*) AS BIGINT) AS active,
  CAST(MAX(COUNT(*)) FILTER (WHERE idx = first_idx) OVER (PARTITION BY first_idx) AS BIGINT) AS cohort_size
FROM (SELECT customer, idx, MIN(idx) OVER (PARTITION BY customer) AS first_idx
      FROM (SELECT DISTINCT customer, year * 12 + month - 1 AS idx FROM stored
            WHERE customer_phone IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL))
GROUP BY first_idx, idx
