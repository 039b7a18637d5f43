-- uses: event_fields
SELECT feed, file_name, line_no, raw AS sent, cleaned FROM event_fields WHERE column_name = 'Referrer'
