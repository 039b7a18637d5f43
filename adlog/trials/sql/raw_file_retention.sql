-- uses: name_facts
SELECT path, file_date, size_bytes
FROM disk_listing JOIN name_facts ON name = path
WHERE file_date < '2024-01-16'
