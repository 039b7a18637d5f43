-- uses: loaded_facts, waiting_facts
WITH heirs AS (
    SELECT feed, key, file_name AS new_file_name, line_no AS new_line_no
    FROM waiting_facts WHERE NOT contains(file_name, '_240614')
    QUALIFY row_number() OVER (PARTITION BY feed, key ORDER BY file_name, line_no) = 1
)
SELECT feed, file_name, line_no, table_name, record_id, event_time, new_file_name, new_line_no
FROM loaded_facts LEFT JOIN heirs USING (feed, key)
WHERE contains(file_name, '_240614')
