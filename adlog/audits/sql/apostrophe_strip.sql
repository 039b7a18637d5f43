-- uses: feed_csv_scan
SELECT file_name, line_no, column_name, sent, replace(sent, '''', '') AS cleaned
FROM (UNPIVOT feed_csv_scan ON COLUMNS(* EXCLUDE (file_name, line_no, field_count)) INTO NAME column_name VALUE sent)
WHERE contains(sent, '''')
