-- uses: name_facts
SELECT path, name AS file_name, if(len(feeds) > 1, 'ambiguous', feeds[1]) AS feed, file_date,
       h.file_name IS NOT NULL AS handled,
       CASE WHEN handled OR len(feeds) <> 1 THEN 'none'
            WHEN name LIKE '%zip' THEN 'unpack'
            WHEN feed = 'Standard' OR (feed IN ('Conversion', 'Rich') AND name LIKE '%csv') THEN 'load'
            WHEN feed = 'Match' AND name LIKE 'MM%' AND NOT contains(name, 'CityMatchFile') THEN 'load'
            ELSE 'none' END AS next_step
FROM disk_listing
JOIN name_facts ON name = string_split(path, '/')[-1]
LEFT JOIN handled_files h ON h.file_name = name
