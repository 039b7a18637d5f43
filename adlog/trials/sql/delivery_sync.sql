SELECT file_name, octet_length(content) AS size_bytes
FROM deliveries
WHERE file_name NOT LIKE '%done' AND file_name <> 'info' AND NOT contains(file_name, 'test')
  AND file_name NOT IN (SELECT file_name FROM handled_files)
