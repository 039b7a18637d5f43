-- uses: standard_records
SELECT * EXCLUDE (pending, listed, adv_table, event_day) FROM standard_records
