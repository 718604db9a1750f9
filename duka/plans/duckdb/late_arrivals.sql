-- with: listed
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(count_if(landed >= date_trunc('month', ts) + INTERVAL 2 MONTH) AS BIGINT) AS late_lines,
  CAST(greatest(max(floor(epoch(landed - (date_trunc('month', ts) + INTERVAL 1 MONTH)) / 86400)), 0) AS INTEGER) AS max_delay_days
FROM (
  SELECT try_strptime(l.transaction_date, '%Y-%m-%d %H:%M:%S') AS ts,
         timezone('UTC', f.landed_at) AS landed
  FROM listed l JOIN raw_files f ON f.object_key = l.source_file
  WHERE regexp_full_match(l.transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
) WHERE ts IS NOT NULL
GROUP BY 1, 2
