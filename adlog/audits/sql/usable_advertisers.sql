SELECT row_no, try_cast(advertiser_id AS BIGINT) AS advertiser_id, advertiser_name,
       'Std_' || replace(advertiser_name, ' ', '_') AS adv_table
FROM advertisers a
WHERE advertiser_name IS NOT NULL AND regexp_full_match(a.advertiser_id, ' *[+-]?\d+ *')
  AND try_cast(a.advertiser_id AS BIGINT) IS NOT NULL
