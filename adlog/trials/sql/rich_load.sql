-- uses: rich_records
SELECT * EXCLUDE (file_name, line_no, pending)
FROM rich_records r
WHERE pending AND NOT EXISTS (
    FROM rich_store s
    WHERE lower(s.event_id) = lower(r.event_id) AND lower(s.user_id) = lower(r.user_id)
      AND s.interaction_date = r.interaction_date)
QUALIFY row_number() OVER (
    PARTITION BY lower(event_id), lower(user_id), interaction_date ORDER BY file_name, line_no) = 1
