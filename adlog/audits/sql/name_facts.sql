-- Every file name and path in the snapshot, with the feed words that it holds and its date.
WITH names(name) AS (
    SELECT path FROM disk_listing
    UNION SELECT string_split(path, '/')[-1] FROM disk_listing
    UNION SELECT file_name FROM handled_files
    UNION SELECT file_name FROM deliveries
    UNION SELECT file_name FROM standard_lines
    UNION SELECT file_name FROM conversion_lines
    UNION SELECT file_name FROM rich_lines
)
SELECT name,
       [word FOR word IN ['Rich', 'Standard', 'Conversion', 'Match'] IF contains(name, word)] AS feeds,
       replace(replace(name, '.csv', ''), '.zip', '') AS stem,
       try_strptime(CASE WHEN regexp_matches(stem, '_\d{6}$') THEN right(stem, 6)
                         WHEN regexp_matches(stem, '\d{6}_\d\d$') THEN left(right(stem, 9), 6) END,
                    '%y%m%d')::DATE AS file_date
FROM names
