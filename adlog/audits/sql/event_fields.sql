-- uses: event_lines, feed_columns
-- One row per record and required column, with the raw and the cleaned text.
SELECT feed, file_name, line_no, c.* EXCLUDE (feed),
       len(fields) AS field_count,
       len(fields) > len(names) AS too_long,
       fields[len(names) + 1 - list_position(list_reverse(names), column_name)] AS raw,
       CASE WHEN column_name = 'Referrer' THEN regexp_extract(replace(raw, '''', ''), '^[^?;]*')
            WHEN feed = 'Standard' THEN replace(raw, '''', '')
            ELSE raw END AS cleaned
FROM event_lines JOIN feed_columns c USING (feed)
WHERE NOT is_header
