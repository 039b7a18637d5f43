-- uses: usable_advertisers
SELECT advertiser_id, row_number() OVER in_order AS version_no, advertiser_name, adv_table,
       row_no AS from_row, lead(row_no) OVER in_order AS to_row
FROM (
    FROM usable_advertisers
    QUALIFY advertiser_name IS DISTINCT FROM lag(advertiser_name) OVER (PARTITION BY advertiser_id ORDER BY row_no)
)
WINDOW in_order AS (PARTITION BY advertiser_id ORDER BY row_no)
