SELECT f.object_key, CAST(coalesce(c.n, 0) AS BIGINT) AS line_count
FROM raw_files f
LEFT JOIN (SELECT source_file, COUNT(*) AS n FROM raw_transactions GROUP BY source_file) c ON c.source_file = f.object_key
WHERE starts_with(f.object_key, 'raw/') AND ends_with(f.object_key, '.csv')
