-- uses: standard_records
SELECT * EXCLUDE (file_name, line_no, pending, listed)
FROM standard_records r
WHERE pending AND NOT EXISTS (
    FROM standard_store s
    WHERE s.adv_table = r.adv_table AND lower(s.event_id) = lower(r.event_id) AND s.event_date = r.event_date)
QUALIFY row_number() OVER (PARTITION BY adv_table, lower(event_id), event_date ORDER BY file_name, line_no) = 1
