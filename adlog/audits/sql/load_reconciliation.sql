-- uses: loadable_files, record_verdicts, record_fates
SELECT feed, file_name, records, count(reason) AS quarantined, count(*) FILTER (is_stored) AS already_stored,
       count(*) FILTER (NOT is_stored AND place > 1) AS repeated,
       count(*) FILTER (NOT is_stored AND place = 1) AS loaded
FROM loadable_files
LEFT JOIN record_verdicts USING (feed, file_name)
LEFT JOIN record_fates USING (feed, file_name, line_no)
WHERE file_name NOT IN (SELECT file_name FROM handled_files)
GROUP BY ALL
