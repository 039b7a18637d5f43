-- uses: event_lines
SELECT feed, file_name, count(*) - 1 AS records
FROM event_lines
WHERE if(feed = 'Standard', contains(file_name, 'Standard'),
         file_name LIKE '%csv' AND NOT contains(file_name, 'Standard'))
GROUP BY ALL
