-- uses: record_fates
SELECT feed, file_name, line_no FROM record_fates WHERE place = 1
