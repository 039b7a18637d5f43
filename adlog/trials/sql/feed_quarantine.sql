-- uses: record_verdicts, event_lines
SELECT feed, file_name, line_no, reason, line
FROM record_verdicts JOIN event_lines USING (feed, file_name, line_no)
WHERE reason IS NOT NULL
