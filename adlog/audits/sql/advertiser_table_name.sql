SELECT DISTINCT advertiser_name, 'Std_' || replace(advertiser_name, ' ', '_') AS adv_table
FROM advertisers
WHERE advertiser_name IS NOT NULL
