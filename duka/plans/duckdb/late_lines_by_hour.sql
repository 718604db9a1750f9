-- with: listed, survivors, clean
SELECT time_bucket(INTERVAL 1 HOUR, transaction_date) AS window_start,
  CAST(count_if(NOT is_late) AS BIGINT) AS on_time,
  CAST(count_if(is_late) AS BIGINT) AS late,
  CAST(SUM(CASE WHEN is_late THEN amount END) AS DECIMAL(22,2)) AS late_revenue
FROM (SELECT *, coalesce(transaction_date < prev_max - INTERVAL 48 HOUR, false) AS is_late
      FROM (SELECT *, MAX(transaction_date) OVER (ORDER BY source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
            FROM clean))
GROUP BY 1
