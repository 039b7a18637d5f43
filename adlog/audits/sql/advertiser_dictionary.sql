-- uses: usable_advertisers
SELECT advertiser_id, advertiser_name, adv_table
FROM usable_advertisers
QUALIFY row_no = max(row_no) OVER (PARTITION BY advertiser_id)
