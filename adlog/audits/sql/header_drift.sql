-- uses: event_lines, feed_columns
SELECT feed, header, count(*) FILTER (is_header) AS files, count(*) FILTER (NOT is_header) AS records,
       min(file_name) AS first_file,
       list_sort([name FOR name IN required IF NOT list_contains(names, name)]) AS missing_columns,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(required, name)])) AS extra_columns
FROM event_lines JOIN (SELECT feed, list(column_name) AS required FROM feed_columns GROUP BY feed) USING (feed)
GROUP BY feed, header, names, required
