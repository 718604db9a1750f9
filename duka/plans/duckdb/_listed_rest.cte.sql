-- Listed lines (as all_listed) of the files that aren't withdrawn.
SELECT * FROM all_listed WHERE NOT starts_with(source_file, 'raw/2024/05/')
