SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS landing_hour,
  CAST(COUNT(*) AS BIGINT) AS files, CAST(SUM(size_bytes) AS BIGINT) AS bytes, CAST(SUM(coalesce(n, 0)) AS BIGINT) AS lines
FROM raw_files f LEFT JOIN (SELECT source_file, COUNT(*) AS n FROM raw_transactions GROUP BY source_file) c ON c.source_file = f.object_key
WHERE starts_with(object_key, 'raw/') AND ends_with(object_key, '.csv')
GROUP BY 1
