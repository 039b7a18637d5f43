-- uses: standard_records
SELECT file_name, line_no, advertiser_id, adv_table, listed FROM standard_records
