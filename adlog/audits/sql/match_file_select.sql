SELECT file_name, count(*) - 1 AS records
FROM match_lines
WHERE file_name LIKE 'MM%' AND NOT contains(file_name, 'CityMatchFile')
GROUP BY ALL
