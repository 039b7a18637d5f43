-- uses: event_fields, record_verdicts
SELECT feed, file_name, line_no, cleaned AS sent, event_time
FROM event_fields JOIN record_verdicts USING (feed, file_name, line_no)
WHERE is_time
