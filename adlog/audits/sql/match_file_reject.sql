-- uses: match_file_status
SELECT file_name, first_bad_line FROM match_file_status WHERE status = 'rejected'
