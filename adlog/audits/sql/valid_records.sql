-- uses: valid_fields
-- Usable records, with their stored values by header name and whether the next load takes their file.
SELECT feed, file_name, line_no, event_time,
       map(list(column_name), list(stored)) AS v,
       max(try_cast(cleaned AS BIGINT)) FILTER (column_name = 'AdvertiserID') AS sent_advertiser_id,
       file_name NOT IN (SELECT file_name FROM handled_files)
           AND if(feed = 'Standard', contains(file_name, 'Standard'),
                  file_name LIKE '%csv' AND NOT contains(file_name, 'Standard')) AS pending
FROM valid_fields
GROUP BY feed, file_name, line_no, event_time
