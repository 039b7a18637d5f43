-- uses: name_facts
SELECT path, file_date FROM disk_listing JOIN name_facts ON name = path
