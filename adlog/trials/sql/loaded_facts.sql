-- uses: waiting_facts, stored_facts
SELECT * FROM waiting_facts ANTI JOIN stored_facts USING (feed, key)
QUALIFY row_number() OVER (PARTITION BY feed, key ORDER BY file_name, line_no) = 1
