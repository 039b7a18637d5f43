-- uses: name_facts
SELECT file_name, if(len(feeds) = 1, feeds[1], NULL) AS feed,
       CASE WHEN file_name NOT LIKE '%zip' THEN 'not_archive'
            WHEN len(feeds) = 0 THEN 'no_feed'
            WHEN len(feeds) > 1 THEN 'ambiguous'
            ELSE 'archive' END AS kind
FROM deliveries JOIN name_facts ON name = file_name
