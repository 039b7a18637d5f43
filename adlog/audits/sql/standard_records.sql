-- uses: valid_records, advertiser_dictionary
SELECT file_name, line_no, pending, d.adv_table IS NOT NULL AS listed,
       coalesce(d.adv_table, (SELECT adv_table FROM advertiser_dictionary WHERE advertiser_id = 0),
                'Std_Unknown') AS adv_table,
       event_time::DATE AS event_day, v['UserID'] AS user_id, v['EventID'] AS event_id,
       v['EventTypeID']::TINYINT AS event_type_id, event_time AS event_date, v['CampaignID']::INT AS campaign_id,
       v['SiteID']::INT AS site_id, v['EntityID']::INT AS entity_id, v['PlacementID']::INT AS placement_id,
       v['IP'] AS ip, v['AdvertiserID']::INT AS advertiser_id, v['Referrer'] AS referrer
FROM valid_records LEFT JOIN advertiser_dictionary d ON d.advertiser_id = sent_advertiser_id
WHERE feed = 'Standard'
