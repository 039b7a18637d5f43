-- uses: valid_records
SELECT file_name, line_no, pending,
       v['UserID'] AS user_id, v['ConversionID'] AS conversion_id, event_time AS conversion_date,
       v['ConversionTagID'] AS conversion_tag_id, v['AdvertiserID']::INT AS advertiser_id,
       v['Revenue']::DECIMAL(19, 4) AS revenue, v['Quantity']::INT AS quantity, v['OrderID'] AS order_id,
       v['Referrer'] AS referrer, v['IP'] AS ip, v['PlacementID'] AS placement_id, v['SiteID'] AS site_id,
       v['CampaignID'] AS campaign_id, v['AdGroupID'] AS ad_group_id, v['String1'] AS string1,
       v['String2'] AS string2, v['String3'] AS string3, v['String4'] AS string4, v['String5'] AS string5,
       v['WinnerEntityID'] AS winner_entity_id, v['EventTypeID']::TINYINT AS event_type_id
FROM valid_records
WHERE feed = 'Conversion'
