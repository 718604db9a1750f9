-- with: stored
SELECT customer, component, CAST(COUNT(*) OVER (PARTITION BY component) AS BIGINT) AS component_size FROM (
  SELECT customer, MIN(c2) AS component FROM (
    WITH RECURSIVE edges AS (
      SELECT DISTINCT customer, mpesa_ref FROM stored
      WHERE customer_phone IS NOT NULL AND mpesa_ref IS NOT NULL AND mpesa_ref <> 'N/A'
    ), links AS (
      SELECT DISTINCT a.customer AS c1, b.customer AS c2 FROM edges a JOIN edges b ON a.mpesa_ref = b.mpesa_ref
    ), reach(c1, c2) USING KEY (c1, c2) AS (
      SELECT c1, c2 FROM links
      UNION
      SELECT r.c1, l.c2 FROM reach r JOIN links l ON l.c1 = r.c2
    )
    SELECT c1 AS customer, c2 FROM reach
  ) GROUP BY customer
) QUALIFY COUNT(*) OVER (PARTITION BY component) >= 2
