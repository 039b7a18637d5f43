SELECT file_name, posted_at
FROM deliveries
WHERE file_name NOT LIKE '%done' AND file_name <> 'info' AND NOT contains(file_name, 'test')
