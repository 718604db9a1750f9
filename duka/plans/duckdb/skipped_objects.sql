SELECT object_key, size_bytes,
       CASE WHEN NOT starts_with(object_key, 'raw/') THEN 'outside_prefix' ELSE 'not_csv' END AS reason
FROM raw_files
WHERE NOT (starts_with(object_key, 'raw/') AND ends_with(object_key, '.csv'))
